-- uses: record_profiles
WITH fields AS (
    SELECT unnest(['address', 'email', 'first_name', 'last_name', 'mobile', 'post_code']) AS field
), rules AS (
    SELECT concat_ws('+', x.field, nullif(y.field, x.field)) AS rule_name
    FROM fields AS x JOIN fields AS y ON x.field <= y.field
), cells AS (
    SELECT dl_file_timestamp || '/' || dl_line_no || '/' || dl_file_prefix AS record, field, cell
    FROM record_profiles
    UNPIVOT INCLUDE NULLS (cell FOR field IN (address, email, first_name, last_name, mobile, post_code))
), keys AS (
    SELECT record, concat_ws('+', x.field, nullif(y.field, x.field)) AS rule_name, x.cell AS one, y.cell AS two
    FROM cells AS x JOIN cells AS y USING (record)
    WHERE x.field <= y.field
), costs AS (
    SELECT rule_name, sum(size * (size - 1) // 2)::BIGINT AS candidate_pairs, max(size) AS largest_block
    FROM (SELECT rule_name, count(*) AS size FROM keys WHERE one || two IS NOT NULL GROUP BY rule_name, one, two)
    GROUP BY rule_name
), verdicts AS (
    SELECT
        a.rule_name, count(*) FILTER (is_match AND a.one = b.one AND a.two = b.two) AS true_joins,
        count(*) FILTER (NOT is_match AND a.one = b.one AND a.two = b.two) AS false_joins,
        count(*) FILTER (is_match) - true_joins AS missed
    FROM reviewed_pairs
    JOIN keys AS a ON a.record = left_file_timestamp || '/' || left_line_no || '/' || left_file_prefix
    JOIN keys AS b ON b.record = right_file_timestamp || '/' || right_line_no || '/' || right_file_prefix
    WHERE a.rule_name = b.rule_name
    GROUP BY a.rule_name
)
SELECT
    rule_name, coalesce(COLUMNS('^(candidate_pairs|largest_block|.*_joins|missed)$'), 0) AS '\1',
    true_joins / nullif(true_joins + false_joins, 0) AS pair_precision,
    true_joins / nullif(true_joins + missed, 0) AS pair_recall
FROM rules LEFT JOIN costs USING (rule_name) LEFT JOIN verdicts USING (rule_name)

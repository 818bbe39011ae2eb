-- uses: name_exact_match
-- DuckDB's levenshtein counts bytes, so other characters are first exchanged for unused lower-case letters.
WITH names AS (
    SELECT std_post_code, upr_fname || ' ' || upr_lname AS name, count(*) AS name_rows
    FROM name_exact_match
    WHERE upr_fname <> '' AND upr_lname <> ''
    GROUP BY ALL
), spelled AS (
    SELECT *, regexp_replace(name, '[[:ascii:]]', '', 'g') AS wide FROM names
)
SELECT
    std_post_code, a.name AS name_a, b.name AS name_b,
    levenshtein(
        translate(a.name, a.wide || b.wide, 'abcdefghijklmnopqrstuvwxyz.,*"/!{|}~'),
        translate(b.name, a.wide || b.wide, 'abcdefghijklmnopqrstuvwxyz.,*"/!{|}~')
    )::INT AS distance,
    a.name_rows AS rows_a, b.name_rows AS rows_b
FROM spelled AS a JOIN spelled AS b USING (std_post_code)
WHERE a.name < b.name AND abs(length(a.name) - length(b.name)) <= 2 AND distance <= 2

-- uses: reconciled_rows, name_phonetic_match, email_match
WITH customers AS (
    SELECT
        'exact' AS method, dl_file_timestamp, dl_file_prefix, dl_line_no,
        [std_title, std_lname, std_fname, std_mnames, std_addr_lines, std_post_code, std_email_id] AS identity
    FROM reconciled_rows
    UNION ALL
    SELECT
        'phonetic', dl_file_timestamp, dl_file_prefix, dl_line_no,
        [name_str_mri, std_addr_lines, std_post_code, std_email_str, std_email_domain]
    FROM name_phonetic_match FULL JOIN email_match USING (dl_file_timestamp, dl_file_prefix, dl_line_no)
), joined AS (
    SELECT DISTINCT review_id, a.method, true AS is_joined
    FROM reviewed_pairs
    JOIN customers AS a ON a.dl_file_timestamp = left_file_timestamp
        AND a.dl_file_prefix = left_file_prefix AND a.dl_line_no = left_line_no
    JOIN customers AS b ON b.dl_file_timestamp = right_file_timestamp
        AND b.dl_file_prefix = right_file_prefix AND b.dl_line_no = right_line_no
    WHERE a.method = b.method AND a.identity IS NOT DISTINCT FROM b.identity
)
SELECT
    method,
    count(*) FILTER (is_match AND is_joined) AS true_joins,
    count(*) FILTER (NOT is_match AND is_joined) AS false_joins,
    count(*) FILTER (is_match AND is_joined IS NULL) AS missed,
    true_joins / nullif(true_joins + false_joins, 0) AS pair_precision,
    true_joins / nullif(true_joins + missed, 0) AS pair_recall
FROM (SELECT *, unnest(['exact', 'phonetic']) AS method FROM reviewed_pairs WHERE is_match IS NOT NULL)
LEFT JOIN joined USING (review_id, method)
GROUP BY method

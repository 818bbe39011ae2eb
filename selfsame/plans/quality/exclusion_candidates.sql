-- uses: reconciled_rows, exclusion_entries
SELECT
    std_email_id, count(DISTINCT std_lname) FILTER (std_lname <> '') AS surname_count,
    count(DISTINCT std_post_code) AS post_code_count, count(*) AS row_count
FROM reconciled_rows
WHERE std_email_id <> '' AND std_email_id NOT IN (SELECT entry FROM exclusion_entries)
GROUP BY std_email_id
HAVING surname_count > 5

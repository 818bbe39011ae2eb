-- uses: email_match
SELECT
    std_email_str, std_email_domain, count(*) AS row_count,
    count(DISTINCT dl_file_timestamp || '/' || dl_line_no || '/' || dl_file_prefix) AS record_count,
    count(DISTINCT email_id) AS spelling_count
FROM email_match
GROUP BY ALL

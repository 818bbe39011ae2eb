-- uses: location_match
SELECT
    std_post_code, std_addr_lines, count(*) AS row_count,
    count(DISTINCT dl_file_timestamp || '/' || dl_line_no || '/' || dl_file_prefix) AS record_count
FROM location_match
GROUP BY ALL

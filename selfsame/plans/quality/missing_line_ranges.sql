-- uses: raw_pieces
SELECT
    dl_file_prefix, dl_file_timestamp,
    lag(dl_line_no, 1, 0) OVER (PARTITION BY dl_file_prefix, dl_file_timestamp ORDER BY dl_line_no) + 1
        AS first_missing,
    dl_line_no - 1 AS last_missing, last_missing - first_missing + 1 AS missing_lines
FROM raw_pieces
WHERE dl_file_prefix IS NOT NULL AND dl_file_timestamp IS NOT NULL AND dl_line_no >= 1
QUALIFY missing_lines > 0

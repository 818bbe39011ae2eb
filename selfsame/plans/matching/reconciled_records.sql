-- uses: reconciled_rows
SELECT * RENAME (dl_file_prefix AS data_source), concat_ws(';', *COLUMNS('^std_')) AS uniq_string_key
FROM (
    SELECT * REPLACE (
        coalesce(std_title, 'NoTitle') AS std_title,
        coalesce(std_lname, 'NoLName') AS std_lname,
        coalesce(std_fname, 'NoFName') AS std_fname,
        coalesce(std_mnames, 'NoMname') AS std_mnames,
        coalesce(std_addr_lines, 'NoAddLn') AS std_addr_lines,
        coalesce(std_post_code, 'NoZipCd') AS std_post_code
    )
    FROM reconciled_rows
)

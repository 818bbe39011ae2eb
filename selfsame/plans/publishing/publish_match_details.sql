-- uses: match_details
SELECT * FROM published_details WHERE record_date <> DATE '2024-05-15' OR NOT EXISTS (FROM match_details)
UNION ALL BY NAME
SELECT
    * EXCLUDE (uniq_string_key) REPLACE (
        nullif(orig_title, 'NoTitle') AS orig_title,
        nullif(orig_fname, 'NoFName') AS orig_fname,
        nullif(orig_lname, 'NoLName') AS orig_lname,
        nullif(orig_mnames, 'NoMname') AS orig_mnames,
        nullif(orig_addr_lines, 'NoAddLn') AS orig_addr_lines,
        nullif(orig_post_code, 'NoZipCd') AS orig_post_code,
        nullif(orig_email_id, 'NoEmail') AS orig_email_id
    ),
    '' AS mobile_no, '' AS daytime_phone, '' AS evening_phone, '' AS name_str_mri,
    TIMESTAMPTZ '2024-05-15 06:00:00+00' AS insert_dttm, insert_dttm AS modified_dttm,
    41 AS job_id, 9002 AS job_run_id, DATE '2024-05-15' AS record_date
FROM match_details

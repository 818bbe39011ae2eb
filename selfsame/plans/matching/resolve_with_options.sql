-- uses: addressed_names, email_match, exclusion_entries
WITH names AS (
    SELECT
        dl_file_timestamp, dl_file_prefix, dl_line_no, std_post_code,
        regexp_replace(coalesce(COLUMNS('^(upr_.*|std_addr_lines)$'), ''), ' +', ' ', 'g') AS '\1'
    FROM addressed_names
    WHERE '' NOT IN (upr_title, upr_fname, upr_lname)
), emails AS (
    SELECT *, std_email_str || '@' || std_email_domain AS email
    FROM email_match
    WHERE std_email_domain <> '' AND email NOT IN (SELECT entry FROM exclusion_entries)
)
SELECT
    upr_title AS std_title, upr_lname AS std_lname, upr_fname AS std_fname, upr_mname AS std_mnames,
    std_addr_lines, std_post_code, coalesce(email, '') AS std_email_id, count(*) AS row_count
FROM names FULL JOIN emails USING (dl_file_timestamp, dl_file_prefix, dl_line_no)
GROUP BY ALL

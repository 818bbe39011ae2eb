-- uses: name_exact_match, email_match
SELECT
    dl_file_timestamp, dl_file_prefix, dl_line_no, coalesce(names.dl_filename, emails.dl_filename) AS dl_filename,
    title, first_name, last_name, middle_names, orig_addr_lines, orig_post_code, email_id,
    upr_title AS std_title, upr_lname AS std_lname, upr_fname AS std_fname, upr_mname AS std_mnames,
    std_addr_lines, std_post_code, coalesce(std_email_str || '@' || std_email_domain, '') AS std_email_id
FROM name_exact_match AS names
FULL JOIN email_match AS emails USING (dl_file_timestamp, dl_file_prefix, dl_line_no)

-- uses: name_exact_match
SELECT
    dl_file_timestamp, dl_file_prefix, dl_line_no, title, first_name, last_name, middle_names,
    COLUMNS('^upr_'), std_addr_lines, std_post_code
FROM name_exact_match

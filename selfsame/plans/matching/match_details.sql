-- uses: numbered_records
SELECT
    customer_id, title AS orig_title, last_name AS orig_lname, first_name AS orig_fname, middle_names AS orig_mnames,
    orig_addr_lines, orig_post_code, email_id AS orig_email_id, dl_filename, dl_line_no,
    1 AS match_rule_id, 'STRING EXACT MATCH' AS match_rule_desc, data_source, uniq_string_key
FROM numbered_records

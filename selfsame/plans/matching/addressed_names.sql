-- uses: cleaned_accounts, location_match
WITH accounts AS (
    SELECT *
    FROM cleaned_accounts
    WHERE regexp_matches(title, '[^ ]') AND regexp_matches(first_name, '[^ ]') AND regexp_matches(last_name, '[^ ]')
    QUALIFY row_number() OVER (
        PARTITION BY dl_file_timestamp, dl_file_prefix, dl_line_no, title, first_name, last_name, middle_names
        ORDER BY dl_filename DESC NULLS LAST, user_id DESC NULLS LAST
    ) = 1
)
SELECT
    upr_title, upr_lname, upr_fname, upr_mname, std_addr_lines, std_post_code, accounts.user_id,
    title, last_name, first_name, middle_names, orig_addr_lines, orig_post_code,
    accounts.dl_filename, dl_file_timestamp, dl_file_prefix, dl_line_no
FROM accounts JOIN location_match USING (dl_file_timestamp, dl_file_prefix, dl_line_no)

-- uses: usable_addresses
SELECT
    dl_file_timestamp, dl_file_prefix, dl_line_no, dl_filename, user_id,
    std_addr_lines, orig_addr_lines, orig_post_code, std_post_code
FROM usable_addresses
QUALIFY row_number() OVER (
    PARTITION BY dl_file_timestamp, dl_file_prefix, dl_line_no, upper_lines, std_post_code
    ORDER BY dl_filename DESC NULLS LAST, user_id DESC NULLS LAST, orig_addr_lines DESC, orig_post_code DESC
) = 1

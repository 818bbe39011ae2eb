-- uses: addressed_names
WITH spelled AS (
    SELECT *, regexp_extract_all(concat(upr_title, upr_fname, upr_lname, upr_mname), '[^ \t\n\v\f\r]') AS letters
    FROM addressed_names
), reduced AS (
    SELECT *, list_filter(letters, lambda letter, i: i = 1 OR NOT contains('AEIOU' || letters[i - 1], letter)) AS kept
    FROM spelled
)
SELECT
    upr_title, upr_lname, upr_fname, upr_mname, std_addr_lines, std_post_code, user_id,
    title, last_name, first_name, middle_names,
    coalesce(array_to_string(if(len(kept) > 6, kept[:3] || kept[-3:], kept), ''), '') AS name_str_mri,
    orig_addr_lines, orig_post_code, dl_filename, dl_file_timestamp, dl_file_prefix, dl_line_no
FROM reduced

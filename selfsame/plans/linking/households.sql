-- uses: name_exact_match
WITH people AS (
    SELECT
        replace(std_post_code, ' ', '') AS post_code_key, replace(std_addr_lines, ' ', '') AS address_key,
        upr_lname, upr_fname, dl_file_timestamp || '/' || dl_line_no || '/' || dl_file_prefix AS record
    FROM name_exact_match
    WHERE '' NOT IN (address_key, upr_lname, upr_fname)
), counted AS (
    SELECT *, count(DISTINCT record) OVER (PARTITION BY post_code_key, address_key, upr_lname, upr_fname) AS own_records
    FROM people
)
SELECT
    post_code_key, address_key, upr_lname, count(DISTINCT upr_fname) AS member_count,
    count(DISTINCT record) AS record_count, first(upr_fname ORDER BY own_records DESC, upr_fname) AS addressee,
    count(*) OVER (PARTITION BY post_code_key, address_key) AS surnames_at_address
FROM counted
GROUP BY post_code_key, address_key, upr_lname

-- uses: name_phonetic_match, email_match
WITH customers AS (
    SELECT
        name_str_mri, std_addr_lines, std_post_code,
        coalesce(std_email_str || '@' || std_email_domain, '') AS std_email_id, count(*) AS row_count,
        count(DISTINCT [upr_title, upr_lname, upr_fname, upr_mname]) FILTER (upr_title IS NOT NULL) AS name_count
    FROM name_phonetic_match FULL JOIN email_match USING (dl_file_timestamp, dl_file_prefix, dl_line_no)
    GROUP BY ALL
)
SELECT
    row_number() OVER (ORDER BY name_str_mri NULLS FIRST, std_addr_lines, std_post_code, std_email_id) AS customer_id,
    *
FROM customers

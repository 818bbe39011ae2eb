-- uses: name_phonetic_match
SELECT
    name_str_mri, count(*) AS row_count, count(DISTINCT [upr_title, upr_lname, upr_fname, upr_mname]) AS name_count,
    count(DISTINCT std_post_code) AS post_code_count
FROM name_phonetic_match
GROUP BY ALL

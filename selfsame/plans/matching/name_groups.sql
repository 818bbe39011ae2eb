-- uses: name_exact_match
SELECT *, count(*) OVER (PARTITION BY upr_title, upr_lname, upr_fname, upr_mname) AS group_size FROM name_exact_match

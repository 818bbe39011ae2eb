-- uses: name_exact_match
SELECT COLUMNS('^upr_'), count(*) AS row_count, count(DISTINCT [std_post_code, std_addr_lines]) AS address_count
FROM name_exact_match
GROUP BY ALL

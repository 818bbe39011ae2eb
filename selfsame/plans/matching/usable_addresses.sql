-- uses: standard_addresses
SELECT * FROM standard_addresses WHERE std_post_code NOT IN ('', '-', '.', 'NULL')

-- uses: unique_customers
SELECT
    customer_id, nullif(std_title, 'NoTitle') AS std_title, nullif(std_lname, 'NoLName') AS std_lname,
    nullif(std_fname, 'NoFName') AS std_fname, nullif(std_mnames, 'NoMname') AS std_mnames,
    nullif(std_addr_lines, 'NoAddLn') AS std_addr_lines, nullif(std_post_code, 'NoZipCd') AS std_post_code, std_email_id
FROM unique_customers

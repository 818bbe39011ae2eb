SELECT *, [std_title, std_lname, std_fname, std_mnames, std_addr_lines, std_post_code, std_email_id] AS whole_identity
FROM published_customers
QUALIFY record_date = max(record_date) OVER ()

-- Each identity of each published date with its least id, and the dates around that date.
WITH run_dates AS (
    SELECT
        record_date, row_number() OVER in_order AS run_no,
        lag(record_date) OVER in_order AS previous_date, lead(record_date) OVER in_order AS next_date
    FROM (SELECT DISTINCT record_date FROM published_customers)
    WINDOW in_order AS (ORDER BY record_date)
)
SELECT
    run_dates.*, min(customer_id) AS customer_id,
    struct_pack(std_title, std_lname, std_fname, std_mnames, std_addr_lines, std_post_code, std_email_id) AS who
FROM published_customers JOIN run_dates USING (record_date)
GROUP BY ALL

-- uses: todays_customers, match_details
SELECT
    todays_customers.*, data_source, dl_filename, dl_line_no,
    41::BIGINT AS job_id, 9001::BIGINT AS job_run_id, DATE '2024-05-15' AS record_date
FROM match_details JOIN todays_customers USING (customer_id)

-- uses: todays_customers
SELECT * FROM published_customers WHERE record_date <> DATE '2024-05-15' OR NOT EXISTS (FROM todays_customers)
UNION ALL BY NAME
SELECT
    *, '' AS mobile_no, '' AS daytime_phone, '' AS evening_phone, 'Y' AS active_ind,
    TIMESTAMPTZ '2024-05-15 06:00:00+00' AS insert_dttm, insert_dttm AS modified_dttm,
    41 AS job_id, 9002 AS job_run_id, DATE '2024-05-15' AS record_date
FROM todays_customers

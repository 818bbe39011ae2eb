-- uses: daily_customer_run
SELECT customer_id, COLUMNS('^std_'), count(*) AS detail_rows, job_run_id, record_date
FROM daily_customer_run
GROUP BY ALL

WITH customers AS (
    SELECT
        record_date, list_value(*COLUMNS('^std_')) AS whole_identity,
        lead(customer_id) OVER (PARTITION BY record_date ORDER BY customer_id) - customer_id AS step,
        (record_date, customer_id) IN (SELECT (record_date, customer_id) FROM published_details) AS is_used
    FROM published_customers
), details AS (
    SELECT
        record_date,
        (record_date, customer_id) NOT IN (SELECT (record_date, customer_id) FROM published_customers) AS is_orphan
    FROM published_details
)
SELECT
    record_date, count(is_used) AS customer_rows, count(is_orphan) AS detail_rows,
    count(*) FILTER (is_orphan) AS orphan_details, count(*) FILTER (NOT is_used) AS unused_customers,
    customer_rows - count(DISTINCT whole_identity) AS repeated_identities, count(*) FILTER (step > 1) AS id_gaps,
    orphan_details + unused_customers + repeated_identities + id_gaps = 0 AS is_sound
FROM (FROM customers UNION ALL BY NAME FROM details)
GROUP BY record_date

-- uses: customer_links
WITH RECURSIVE reach AS (
    SELECT record_date, customer_id, customer_id AS from_id FROM published_customers
    UNION
    SELECT record_date, customer_id, to_id FROM reach JOIN customer_links USING (record_date, from_id)
)
SELECT record_date, customer_id, min(from_id) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL

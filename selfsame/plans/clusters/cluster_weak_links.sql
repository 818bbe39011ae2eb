-- uses: identity_clusters, customer_links
-- Every piece holds a user of the removed email, so the search starts from those.
WITH RECURSIVE reach AS (
    SELECT record_date, email AS removed, from_id AS customer_id, from_id FROM customer_links WHERE rule = 'email'
    UNION
    SELECT record_date, removed, customer_id, to_id
    FROM reach JOIN customer_links USING (record_date, from_id)
    WHERE email IS DISTINCT FROM removed
), pieces AS (
    SELECT DISTINCT record_date, removed, cluster_id, cluster_size, min(from_id) AS piece, count(*) AS customers
    FROM reach JOIN identity_clusters USING (record_date, customer_id)
    GROUP BY record_date, removed, cluster_id, cluster_size, customer_id
)
SELECT
    record_date, removed AS std_email_id, cluster_id, cluster_size,
    count(*) AS piece_count, max(customers) AS largest_piece
FROM pieces
GROUP BY ALL
HAVING count(*) FILTER (customers >= 2) >= 2

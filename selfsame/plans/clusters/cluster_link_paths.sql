-- uses: identity_clusters, customer_links
WITH RECURSIVE walks AS (
    SELECT record_date, customer_id AS from_id, cluster_id, cluster_size, 0 AS steps
    FROM identity_clusters
    WHERE customer_id = cluster_id
    UNION
    SELECT record_date, to_id, cluster_id, cluster_size, steps + 1
    FROM walks JOIN customer_links USING (record_date, from_id)
    WHERE steps < cluster_size
), distances AS (
    SELECT record_date, from_id AS customer_id, cluster_id, min(steps) AS hops FROM walks GROUP BY ALL
), last_steps AS (
    SELECT distances.record_date, to_id AS customer_id, hops + 1 AS hops, from_id AS via_id, rule AS via_rule
    FROM distances JOIN customer_links ON customer_links.record_date = distances.record_date AND from_id = customer_id
)
SELECT *
FROM distances LEFT JOIN last_steps USING (record_date, customer_id, hops)
QUALIFY row_number() OVER (PARTITION BY record_date, customer_id ORDER BY via_id, via_rule) = 1

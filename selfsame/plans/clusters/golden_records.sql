-- uses: identity_clusters, linking_values
WITH weights AS (
    SELECT record_date, customer_id, count(*) AS details FROM published_details GROUP BY ALL
), members AS (
    SELECT *, coalesce(details, 0) AS weight
    FROM identity_clusters
    JOIN linking_values USING (record_date, customer_id)
    LEFT JOIN weights USING (record_date, customer_id)
), clusters AS (
    SELECT record_date, cluster_id, cluster_size, sum(weight)::BIGINT AS detail_rows FROM members GROUP BY ALL
), names AS (
    SELECT DISTINCT ON (record_date, cluster_id) record_date, cluster_id, std_title, std_lname, std_fname, std_mnames
    FROM members
    WHERE std_lname <> ''
    GROUP BY record_date, cluster_id, std_title, std_lname, std_fname, std_mnames
    ORDER BY sum(weight) DESC, std_lname, std_fname NULLS FIRST, std_mnames NULLS FIRST, std_title NULLS FIRST
), addresses AS (
    SELECT DISTINCT ON (record_date, cluster_id) record_date, cluster_id, std_addr_lines, std_post_code
    FROM members
    WHERE std_addr_lines <> ''
    GROUP BY record_date, cluster_id, std_addr_lines, std_post_code
    ORDER BY sum(weight) DESC, std_post_code NULLS FIRST, std_addr_lines
), emails AS (
    SELECT DISTINCT ON (record_date, cluster_id) record_date, cluster_id, email AS std_email_id
    FROM members
    WHERE email IS NOT NULL
    GROUP BY record_date, cluster_id, email
    ORDER BY sum(weight) DESC, email
)
SELECT *
FROM clusters
LEFT JOIN names USING (record_date, cluster_id)
LEFT JOIN addresses USING (record_date, cluster_id)
LEFT JOIN emails USING (record_date, cluster_id)

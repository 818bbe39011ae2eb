-- uses: linking_values
SELECT record_date, a.customer_id AS from_id, b.customer_id AS to_id, 'email' AS rule, email
FROM linking_values AS a JOIN linking_values AS b USING (record_date, email)
WHERE from_id <> to_id
UNION ALL
SELECT record_date, a.customer_id, b.customer_id, 'name_post_code', NULL
FROM linking_values AS a JOIN linking_values AS b USING (record_date, name)
WHERE a.customer_id <> b.customer_id

WITH RECURSIVE traits AS (
    SELECT record_date, customer_id, to_json(list_value(*COLUMNS('^std_')))::VARCHAR AS trait FROM published_customers
    UNION
    SELECT record_date, customer_id, dl_line_no || '/' || dl_filename
    FROM published_details SEMI JOIN published_customers USING (record_date, customer_id)
), links AS (
    SELECT DISTINCT a.record_date AS kin_date, a.customer_id AS kin_id, b.record_date AS to_date, b.customer_id AS to_id
    FROM traits AS a JOIN traits AS b USING (trait)
), reach AS (
    SELECT record_date, customer_id, record_date AS kin_date, customer_id AS kin_id FROM published_customers
    UNION
    SELECT record_date, customer_id, to_date, to_id FROM reach JOIN links USING (kin_date, kin_id)
)
SELECT
    record_date, customer_id, min(kin_date) AS first_date, first(kin_id ORDER BY kin_date, kin_id) AS first_id,
    count(DISTINCT kin_date) AS date_count
FROM reach
GROUP BY ALL

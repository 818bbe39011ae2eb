-- uses: exclusion_entries
WITH customers AS (
    SELECT *, coalesce(std_email_id IN (SELECT entry FROM exclusion_entries WHERE entry <> ''), false) AS was_hit
    FROM published_customers
)
SELECT
    record_date, customer_id, if(was_hit, '', std_email_id) AS std_email_id, was_hit,
    count(match_rule_id) AS detail_rows, count(orig_email_id) FILTER (NOT was_hit) AS detail_emails
FROM customers LEFT JOIN published_details USING (record_date, customer_id)
WHERE NOT (was_hit AND std_lname IS NULL)
GROUP BY ALL

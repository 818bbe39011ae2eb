SELECT
    unnamed.record_date, unnamed.customer_id, unnamed.std_email_id,
    count(DISTINCT [named.std_lname, named.std_fname]) FILTER (named.customer_id IS NOT NULL) AS name_count,
    CASE name_count WHEN 0 THEN 'unmatched' WHEN 1 THEN 'attached' ELSE 'ambiguous' END AS status,
    if(name_count = 1, min(named.customer_id), NULL) AS attached_to
FROM published_customers AS unnamed
LEFT JOIN (FROM published_customers WHERE std_lname IS NOT NULL) AS named USING (record_date, std_email_id)
WHERE unnamed.std_lname IS NULL AND unnamed.std_email_id <> ''
GROUP BY unnamed.record_date, unnamed.customer_id, unnamed.std_email_id

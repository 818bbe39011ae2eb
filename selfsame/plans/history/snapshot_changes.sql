-- uses: dated_identities
SELECT record_date, previous_date, 'added' AS change_type, customer_id, who.*
FROM dated_identities AS later
WHERE previous_date IS NOT NULL
    AND NOT EXISTS (FROM dated_identities WHERE who = later.who AND record_date = later.previous_date)
UNION ALL
SELECT next_date, record_date, 'removed', customer_id, who.*
FROM dated_identities AS earlier
WHERE next_date IS NOT NULL
    AND NOT EXISTS (FROM dated_identities WHERE who = earlier.who AND record_date = earlier.next_date)

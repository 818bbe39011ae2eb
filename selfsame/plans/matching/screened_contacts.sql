-- uses: exclusion_entries
SELECT *, coalesce(email IN (SELECT entry FROM exclusion_entries), false) AS is_listed
FROM (SELECT *, lower(trim(email_id, ' ')) AS email FROM raw_contact)

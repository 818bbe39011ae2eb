WITH keys AS (
    SELECT 'email' AS key_kind, lower(trim(email_id, ' ')) AS key_value FROM raw_contact
    UNION ALL
    SELECT 'post_code', upper(replace(trim(addr_locality_code, ' '), 'ß', 'ss')) FROM raw_location
    UNION ALL
    SELECT 'last_name', upper(replace(trim(last_name, ' '), 'ß', 'ss')) FROM raw_account
)
SELECT *, count(*) AS estimated_rows, (sum(estimated_rows) OVER (PARTITION BY key_kind))::BIGINT AS total_rows
FROM keys
WHERE key_value <> ''
GROUP BY key_kind, key_value
QUALIFY 200 * estimated_rows >= total_rows

-- uses: identity_rows, latest_customers
WITH today AS (
    SELECT COLUMNS('^std_'), list_value(*COLUMNS('^std_')) AS whole_identity FROM identity_rows
), sole_users AS (
    SELECT * FROM latest_customers QUALIFY count(*) OVER (PARTITION BY std_email_id) = 1
), candidates AS (
    SELECT whole_identity, 1 AS match_rule_id, customer_id FROM today JOIN latest_customers USING (whole_identity)
    UNION ALL
    SELECT today.whole_identity, 2, customer_id
    FROM today JOIN latest_customers USING (std_lname, std_fname, std_addr_lines, std_post_code)
    WHERE '' NOT IN (std_lname, std_fname, std_addr_lines, std_post_code)
    UNION ALL
    SELECT today.whole_identity, 3, customer_id
    FROM today JOIN latest_customers USING (std_lname, std_fname, std_email_id)
    WHERE '' NOT IN (std_lname, std_fname, std_email_id)
    UNION ALL
    SELECT today.whole_identity, 4, customer_id FROM today JOIN sole_users USING (std_email_id) WHERE std_email_id <> ''
), links AS (
    SELECT whole_identity, match_rule_id, min(customer_id) AS customer_id, count(*) AS found
    FROM candidates
    GROUP BY whole_identity, match_rule_id
    QUALIFY match_rule_id = min(match_rule_id) OVER (PARTITION BY whole_identity)
)
SELECT COLUMNS('^std_'), match_rule_id, customer_id, coalesce(found, 0) AS candidate_count
FROM today LEFT JOIN links USING (whole_identity)

-- uses: reconciled_rows, user_customer_crosswalk
WITH known AS (
    SELECT record_date, customer_id, COLUMNS('^std_') FROM published_customers
    UNION ALL BY NAME SELECT DISTINCT COLUMNS('^std_') FROM reconciled_rows
), spellings AS (
    SELECT DISTINCT spelling, regexp_replace(lower(spelling), '[\s\x0B,*''"]', '', 'g') AS email
    FROM (
        SELECT std_email_id AS spelling FROM known UNION SELECT orig_email_id FROM published_details
        UNION SELECT email_id FROM reconciled_rows UNION SELECT email_address FROM erasure_requests
        UNION SELECT email_address FROM email_exclusions
    )
), of_logins AS (
    SELECT *, [std_title, std_lname, std_fname, std_mnames, std_addr_lines, std_post_code, std_email_id]::JSON AS identity
    FROM user_customer_crosswalk SEMI JOIN erasure_requests USING (user_id)
    QUALIFY count(DISTINCT nullif(std_lname, '')) OVER (PARTITION BY user_id) <= 5
), erased_emails AS (
    SELECT email FROM spellings
    WHERE strpos(email, '@') > 1
        AND spelling IN (SELECT email_address FROM erasure_requests UNION SELECT std_email_id FROM of_logins)
    EXCEPT SELECT email FROM spellings JOIN email_exclusions ON spelling = email_address
    EXCEPT SELECT email FROM spellings JOIN known ON spelling = std_email_id
        GROUP BY email HAVING count(DISTINCT nullif(std_lname, '')) > 5
), erased AS (
    SELECT spelling FROM spellings SEMI JOIN erased_emails USING (email)
), remaining AS (
    SELECT *
    FROM (
        SELECT *, [std_title, std_lname, std_fname, std_mnames, std_addr_lines, std_post_code, std_email_id]::JSON AS identity
        FROM known
    )
    ANTI JOIN erased ON spelling = std_email_id
    ANTI JOIN (SELECT identity FROM of_logins WHERE std_lname IS NOT NULL) USING (identity)
), old_details AS (
    SELECT record_date, customer_id, count(*) AS details
    FROM published_details ANTI JOIN erased ON spelling = orig_email_id
    GROUP BY ALL
), new_details AS (
    SELECT [std_title, std_lname, std_fname, std_mnames, std_addr_lines, std_post_code, std_email_id]::JSON AS identity,
           count(*) AS details
    FROM reconciled_rows ANTI JOIN erased ON spelling = email_id
    GROUP BY ALL
)
SELECT record_date, customer_id, customer_id AS known_id, std_title, std_lname, std_fname, std_mnames, std_addr_lines,
       std_post_code, std_email_id, coalesce(details, 0) AS detail_rows
FROM remaining LEFT JOIN old_details USING (record_date, customer_id)
WHERE record_date <> DATE '2024-05-15'
UNION ALL
SELECT DATE '2024-05-15',
       row_number() OVER (
           ORDER BY coalesce(std_title, 'NoTitle'), std_lname, std_fname, std_mnames, std_addr_lines, std_post_code,
               std_email_id
       ),
       NULL, std_title, std_lname, std_fname, std_mnames, std_addr_lines, std_post_code, std_email_id, coalesce(details, 0)
FROM remaining LEFT JOIN new_details USING (identity)
WHERE record_date IS NULL

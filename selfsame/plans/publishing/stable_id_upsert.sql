-- uses: identity_rows, latest_customers
WITH today AS (
    SELECT *, list_value(*COLUMNS('^std_')) AS whole_identity FROM identity_rows
), known AS (
    SELECT *, EXISTS (FROM today WHERE today.whole_identity = latest_customers.whole_identity) AS is_kept
    FROM latest_customers
)
SELECT
    customer_id, customer_id AS known_id,
    std_title, std_lname, std_fname, std_mnames, std_addr_lines, std_post_code, std_email_id,
    if(is_kept, 'kept', 'retired') AS outcome, if(is_kept, 'Y', 'N') AS active_ind,
    insert_dttm, if(is_kept, modified_dttm, TIMESTAMPTZ '2024-05-15 02:00:00+00') AS modified_dttm
FROM known
UNION ALL
SELECT
    (SELECT coalesce(max(customer_id), 0) FROM published_customers)
        + row_number() OVER (ORDER BY std_title NULLS FIRST, whole_identity),
    NULL, COLUMNS('^std_'), 'new', 'Y', TIMESTAMPTZ '2024-05-15 02:00:00+00', TIMESTAMPTZ '2024-05-15 02:00:00+00'
FROM today ANTI JOIN known USING (whole_identity)

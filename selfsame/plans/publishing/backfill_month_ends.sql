-- uses: usable_addresses, cleaned_accounts, screened_contacts
WITH dates AS (
    SELECT unnest([DATE '2024-01-31', DATE '2024-02-29', DATE '2024-03-31']) AS record_date
), arrivals AS (
    SELECT dl_filename, min(landed_at) AS landed_at FROM landed_files GROUP BY ALL
), known AS (
    SELECT *
    FROM (
        FROM usable_addresses UNION ALL BY NAME FROM cleaned_accounts UNION ALL BY NAME FROM screened_contacts
    )
    LEFT JOIN arrivals USING (dl_filename)
    JOIN dates ON epoch_us(coalesce(landed_at, dl_file_timestamp)) < epoch_us(record_date + 1)
), addresses AS (
    SELECT DISTINCT
        record_date, dl_file_timestamp, dl_file_prefix, dl_line_no, upper_lines, std_addr_lines, std_post_code
    FROM known
    WHERE std_post_code IS NOT NULL
), accounts AS (
    SELECT DISTINCT
        record_date, dl_file_timestamp, dl_file_prefix, dl_line_no, title, first_name, last_name, middle_names,
        COLUMNS('^upr_')
    FROM known
    WHERE '' NOT IN (trim(title, ' '), trim(first_name, ' '), trim(last_name, ' ')) AND middle_names IS NOT NULL
), emails AS (
    SELECT DISTINCT
        record_date, dl_file_timestamp, dl_file_prefix, dl_line_no, email,
        trim(split_part(email, '@', 1), ' ') || '@' || trim(split_part(email, '@', 2), ' ') AS both_sides
    FROM known
    WHERE contains(email, '@') AND NOT is_listed
), identities AS (
    SELECT
        record_date, upr_title AS std_title, upr_lname AS std_lname, upr_fname AS std_fname, upr_mname AS std_mnames,
        std_addr_lines, std_post_code, coalesce(translate(both_sides, ',*''"', ''), '') AS std_email_id,
        count(*) AS detail_rows
    FROM accounts
    JOIN addresses USING (record_date, dl_file_timestamp, dl_file_prefix, dl_line_no)
    FULL JOIN emails USING (record_date, dl_file_timestamp, dl_file_prefix, dl_line_no)
    GROUP BY ALL
)
SELECT
    record_date,
    row_number() OVER (
        PARTITION BY record_date
        ORDER BY std_title NULLS FIRST, std_lname, std_fname, std_mnames, std_addr_lines, std_post_code, std_email_id
    ) AS customer_id,
    * EXCLUDE (record_date)
FROM identities

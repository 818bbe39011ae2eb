WITH cells AS (
    SELECT 'raw_location' AS table_name, column_name, dl_file_prefix, cell
    FROM raw_location UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^addr_')))
    UNION ALL
    SELECT 'raw_account', column_name, dl_file_prefix, cell
    FROM raw_account UNPIVOT INCLUDE NULLS (cell FOR column_name IN (title, first_name, last_name, middle_names))
    UNION ALL
    SELECT 'raw_contact', 'email_id', dl_file_prefix, email_id FROM raw_contact
)
SELECT
    table_name, column_name, dl_file_prefix, count(*) AS row_count,
    count(*) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(*) FILTER (upper(trim(cell, ' ')) IN ('-', '.', 'NULL')) AS placeholder_count,
    count(*) FILTER (regexp_matches(cell, '[^[:ascii:]]')) AS non_ascii_count,
    count(DISTINCT cell) AS distinct_count, max(length(cell))::INT AS max_length
FROM cells
GROUP BY ALL

-- uses: location_match, name_exact_match, email_match, reconciled_rows
WITH staged AS (
    SELECT 'raw_location' AS stage, * FROM raw_location
    UNION ALL BY NAME SELECT 'raw_account' AS stage, * FROM raw_account
    UNION ALL BY NAME SELECT 'raw_contact' AS stage, * FROM raw_contact
    UNION ALL BY NAME SELECT 'location_match' AS stage, * FROM location_match
    UNION ALL BY NAME SELECT 'name_exact_match' AS stage, * FROM name_exact_match
    UNION ALL BY NAME SELECT 'email_match' AS stage, * FROM email_match
    UNION ALL BY NAME SELECT 'reconciled_records' AS stage, * FROM reconciled_rows
)
SELECT
    stage, dl_file_prefix AS data_source, count(*) AS row_count,
    count(DISTINCT dl_file_timestamp || '/' || dl_line_no || '/' || dl_file_prefix) AS record_count
FROM staged
GROUP BY ALL

-- uses: raw_pieces, location_match, name_exact_match, email_match
-- For each record, the raw tables and the stages in which it has a row.
WITH sightings AS (
    SELECT * FROM raw_pieces
    UNION ALL BY NAME SELECT 'location_match' AS table_name, * FROM location_match
    UNION ALL BY NAME SELECT 'name_exact_match' AS table_name, * FROM name_exact_match
    UNION ALL BY NAME SELECT 'email_match' AS table_name, * FROM email_match
)
SELECT dl_file_timestamp, dl_file_prefix, dl_line_no, list(table_name) AS found_in
FROM sightings
WHERE dl_file_timestamp IS NOT NULL AND dl_file_prefix IS NOT NULL AND dl_line_no IS NOT NULL
GROUP BY ALL

-- uses: numbered_records
SELECT DISTINCT customer_id, COLUMNS('^std_'), uniq_string_key FROM numbered_records

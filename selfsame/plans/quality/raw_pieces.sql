SELECT 'raw_location' AS table_name, * FROM raw_location
UNION ALL BY NAME SELECT 'raw_account' AS table_name, * FROM raw_account
UNION ALL BY NAME SELECT 'raw_contact' AS table_name, * FROM raw_contact

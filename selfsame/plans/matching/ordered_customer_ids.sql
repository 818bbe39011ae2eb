-- uses: unique_customers
SELECT * EXCLUDE (uniq_string_key) FROM unique_customers

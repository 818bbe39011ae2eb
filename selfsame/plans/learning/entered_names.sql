SELECT
    user_id, upper(replace(trim(first_name, ' '), 'ß', 'ss')) AS first_name,
    upper(replace(trim(last_name, ' '), 'ß', 'ss')) AS last_name
FROM raw_account
WHERE regexp_matches(first_name, '[^ ]') AND regexp_matches(last_name, '[^ ]')

-- uses: raw_pieces, cleaned_accounts, location_match, email_match, valid_phones
WITH offers AS (
    SELECT COLUMNS('^dl_') FROM raw_pieces
    UNION ALL BY NAME
    SELECT COLUMNS('^dl_'), [coalesce(upr_lname, ''), coalesce(upr_fname, '')] AS name FROM cleaned_accounts
    UNION ALL BY NAME
    SELECT COLUMNS('^dl_'), [std_post_code, std_addr_lines] AS place FROM location_match
    UNION ALL BY NAME
    SELECT COLUMNS('^dl_'), std_email_str || '@' || std_email_domain AS email FROM email_match
    UNION ALL BY NAME
    SELECT COLUMNS('^dl_'), number FROM valid_phones WHERE kind = 'mobile_no'
)
SELECT
    dl_file_timestamp, dl_file_prefix, dl_line_no,
    nullif(max(name)[2], '') AS first_name, nullif(max(name)[1], '') AS last_name,
    nullif(max(place)[2], '') AS address, max(place)[1] AS post_code, max(email) AS email, max(number) AS mobile
FROM offers
WHERE dl_file_timestamp IS NOT NULL AND dl_file_prefix IS NOT NULL AND dl_line_no IS NOT NULL
GROUP BY ALL

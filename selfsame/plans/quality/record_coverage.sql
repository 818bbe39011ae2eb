-- uses: record_fates
SELECT
    dl_file_prefix, 'raw_location' IN found_in AS has_location, 'raw_account' IN found_in AS has_account,
    'raw_contact' IN found_in AS has_contact, count(*) AS record_count,
    count(*) FILTER ('name_exact_match' IN found_in) AS named_count,
    count(*) FILTER ('name_exact_match' NOT IN found_in AND 'email_match' IN found_in) AS email_only_count,
    record_count - named_count - email_only_count AS lost_count
FROM record_fates
GROUP BY dl_file_prefix, has_location, has_account, has_contact

-- uses: exclusion_entries, screened_contacts, email_match
SELECT
    entry AS email_address, count(*) AS list_rows,
    (SELECT count(DISTINCT (dl_file_timestamp, dl_file_prefix, dl_line_no)) FROM screened_contacts WHERE email = entry)
        AS excluded_contacts,
    (SELECT count(*) FROM email_match WHERE std_email_str || '@' || std_email_domain = entry) AS escaped_contacts
FROM exclusion_entries
GROUP BY entry

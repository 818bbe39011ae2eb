-- uses: screened_contacts
SELECT
    dl_file_timestamp, dl_file_prefix, dl_line_no, max(dl_filename) AS dl_filename, email AS email_id,
    translate(trim(split_part(email, '@', 1), ' '), ',*''"', '') AS std_email_str,
    translate(trim(split_part(email, '@', 2), ' '), ',*''"', '') AS std_email_domain
FROM screened_contacts
WHERE contains(email, '@') AND NOT is_listed
GROUP BY dl_file_timestamp, dl_file_prefix, dl_line_no, email

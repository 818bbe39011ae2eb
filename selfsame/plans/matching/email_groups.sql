-- uses: email_match
SELECT *, count(*) OVER (PARTITION BY std_email_str, std_email_domain) AS group_size FROM email_match

SELECT lower(trim(email_address, ' ')) AS entry FROM email_exclusions WHERE email_address IS NOT NULL

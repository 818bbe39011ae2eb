-- Each customer with its email unless that is a hub, and its name with postcode if that is complete.
SELECT
    *,
    CASE WHEN count(DISTINCT nullif(std_lname, '')) OVER (PARTITION BY record_date, std_email_id) <= 5
        THEN nullif(std_email_id, '')
    END AS email,
    CASE WHEN std_lname <> '' AND std_fname <> '' AND std_post_code <> ''
        THEN [std_lname, std_fname, std_post_code]
    END AS name
FROM published_customers

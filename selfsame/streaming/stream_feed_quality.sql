-- uses: screened_contacts
WITH contacts AS (
    SELECT *, coalesce(email, '') IN ('', 'null') AS is_missing
    FROM screened_contacts
    WHERE dl_file_timestamp IS NOT NULL
)
SELECT
    dl_file_prefix, to_timestamp(floor(epoch(dl_file_timestamp) / 3600) * 3600) AS hour_start, count(*) AS row_count,
    count(*) FILTER (is_missing) AS missing_count,
    count(*) FILTER (NOT is_missing AND is_listed) AS excluded_count,
    count(*) FILTER (NOT is_missing AND NOT is_listed AND NOT contains(email, '@')) AS no_domain_count,
    count(*) FILTER (NOT is_listed AND contains(email, '@')) AS usable_count
FROM contacts
GROUP BY ALL

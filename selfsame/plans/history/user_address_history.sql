-- uses: login_sightings
WITH runs AS (
    SELECT
        *, row_number() OVER (PARTITION BY user_id ORDER BY seen_at)
            - row_number() OVER (PARTITION BY user_id, address ORDER BY seen_at) AS run
    FROM login_sightings
)
SELECT
    user_id, min(seen_at) AS valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
    address[1] AS std_post_code, address[2] AS std_addr_lines, count(*) AS sighting_count
FROM runs
GROUP BY user_id, address, run

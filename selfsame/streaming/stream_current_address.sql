-- uses: login_sightings
SELECT
    user_id, arg_max(address[1], seen_at) AS std_post_code, arg_max(address[2], seen_at) AS std_addr_lines,
    min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM login_sightings
GROUP BY user_id

-- uses: location_match
SELECT *, count(*) OVER (PARTITION BY std_post_code, std_addr_lines) AS group_size FROM location_match

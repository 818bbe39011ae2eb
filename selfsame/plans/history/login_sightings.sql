-- uses: usable_addresses
SELECT user_id, dl_file_timestamp AS seen_at, min([std_post_code, std_addr_lines]) AS address
FROM usable_addresses
WHERE user_id IS NOT NULL AND dl_file_timestamp IS NOT NULL
GROUP BY ALL

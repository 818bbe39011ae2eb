-- uses: reconciled_rows
WITH links AS (
    SELECT
        user_id, COLUMNS('^std_'), count(DISTINCT (dl_file_timestamp, dl_file_prefix, dl_line_no)) AS record_count,
        min(dl_file_timestamp) AS first_seen, max(dl_file_timestamp) AS last_seen
    FROM reconciled_rows JOIN raw_account USING (dl_file_timestamp, dl_file_prefix, dl_line_no)
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    *, count(*) OVER (PARTITION BY user_id) AS customers_of_user,
    count(*) OVER (
        PARTITION BY std_title, std_lname, std_fname, std_mnames, std_addr_lines, std_post_code, std_email_id
    ) AS users_of_customer
FROM links

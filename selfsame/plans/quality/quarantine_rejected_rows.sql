-- uses: raw_pieces, record_fates, exclusion_entries
WITH judged AS (
    SELECT table_name, dl_file_timestamp, dl_file_prefix, dl_line_no, dl_filename, CASE table_name
        WHEN 'raw_location' THEN CASE
            WHEN coalesce(trim(addr_locality_code, ' '), '') = '' THEN 'blank_post_code'
            WHEN upper(trim(addr_locality_code, ' ')) IN ('-', '.', 'NULL') THEN 'junk_post_code'
            WHEN found_in IS NULL THEN 'no_lineage'
            WHEN 'name_exact_match' NOT IN found_in THEN 'no_name'
        END
        WHEN 'raw_account' THEN CASE
            WHEN ('' IN (trim(title, ' '), trim(first_name, ' '), trim(last_name, ' '))) IS NOT FALSE THEN 'blank_name'
            WHEN middle_names IS NULL THEN 'null_middle_name'
            WHEN found_in IS NULL THEN 'no_lineage'
            WHEN 'location_match' NOT IN found_in THEN 'no_address'
        END
        ELSE CASE
            WHEN email_id IS NULL THEN 'null_email'
            WHEN lower(trim(email_id, ' ')) IN (SELECT entry FROM exclusion_entries) THEN 'excluded_email'
            WHEN NOT contains(email_id, '@') THEN 'no_domain'
        END
    END AS reason
    FROM raw_pieces LEFT JOIN record_fates USING (dl_file_timestamp, dl_file_prefix, dl_line_no)
)
SELECT * FROM judged WHERE reason IS NOT NULL

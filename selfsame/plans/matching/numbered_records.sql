-- uses: reconciled_records
SELECT
    dense_rank() OVER (
        ORDER BY std_title, std_lname, std_fname, std_mnames, std_addr_lines, std_post_code, std_email_id
    ) AS customer_id,
    *
FROM reconciled_records

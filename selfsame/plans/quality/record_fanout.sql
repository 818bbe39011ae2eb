-- uses: record_fates, reconciled_rows
SELECT
    dl_file_timestamp, dl_file_prefix, dl_line_no,
    len([stage FOR stage IN found_in IF stage = 'name_exact_match']) AS name_rows,
    len([stage FOR stage IN found_in IF stage = 'email_match']) AS email_rows,
    count(*) AS output_rows, count(DISTINCT list_value(*COLUMNS('^std_'))) AS customer_count
FROM reconciled_rows JOIN record_fates USING (dl_file_timestamp, dl_file_prefix, dl_line_no)
GROUP BY ALL
HAVING output_rows > 1

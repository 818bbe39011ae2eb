-- uses: reconciled_rows, valid_phones
SELECT
    COLUMNS('^std_'),
    coalesce(first(number ORDER BY dl_file_timestamp DESC, number) FILTER (kind = 'mobile_no'), '') AS mobile_no,
    coalesce(first(number ORDER BY dl_file_timestamp DESC, number) FILTER (kind = 'daytime_phone'), '')
        AS daytime_phone,
    coalesce(first(number ORDER BY dl_file_timestamp DESC, number) FILTER (kind = 'evening_phone'), '') AS evening_phone
FROM reconciled_rows LEFT JOIN valid_phones USING (dl_file_timestamp, dl_file_prefix, dl_line_no)
GROUP BY ALL

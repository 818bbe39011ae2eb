-- uses: raw_pieces
WITH deliveries AS (
    SELECT
        table_name, dl_file_timestamp, dl_file_prefix, dl_line_no, dl_filename,
        coalesce(landed_at, dl_file_timestamp) AS arrived_at, count(*) AS row_count
    FROM raw_pieces
    LEFT JOIN (SELECT dl_filename, min(landed_at) AS landed_at FROM landed_files GROUP BY ALL) USING (dl_filename)
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN dl_file_timestamp IS NOT NULL AND dl_file_prefix IS NOT NULL AND dl_line_no IS NOT NULL
        AND dl_filename <> first(dl_filename) OVER latest_first THEN first(dl_filename) OVER latest_first
    END AS superseded_by
FROM deliveries
WINDOW latest_first AS (
    PARTITION BY table_name, dl_file_timestamp, dl_file_prefix, dl_line_no
    ORDER BY dl_filename IS NULL, arrived_at DESC, dl_filename DESC
)

-- uses: raw_pieces
WITH loaded AS (
    SELECT dl_filename, count(DISTINCT dl_line_no) AS lines FROM raw_pieces WHERE dl_filename IS NOT NULL GROUP BY ALL
), logged AS (
    SELECT * FROM landed_files
    QUALIFY row_number() OVER (
        PARTITION BY dl_filename ORDER BY landed_at, declared_lines DESC NULLS LAST, dl_file_timestamp DESC NULLS LAST
    ) = 1
)
SELECT
    dl_filename, landed_at, declared_lines, coalesce(lines, 0) AS loaded_lines,
    landed_at > dl_file_timestamp + INTERVAL 24 HOURS AS is_late,
    CASE
        WHEN landed_at IS NULL THEN 'unlogged'
        WHEN lines IS NULL THEN 'not_loaded'
        WHEN declared_lines IS NULL THEN 'undeclared'
        WHEN lines < declared_lines THEN 'short'
        WHEN lines > declared_lines THEN 'over'
        ELSE 'complete'
    END AS status
FROM loaded FULL JOIN logged USING (dl_filename)

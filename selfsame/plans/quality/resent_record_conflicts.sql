-- uses: raw_pieces
WITH contents AS (
    SELECT DISTINCT
        table_name, dl_file_timestamp, dl_file_prefix, dl_line_no, dl_filename,
        to_json(struct_pack(*COLUMNS(* EXCLUDE dl_filename)))::VARCHAR AS content
    FROM raw_pieces
    WHERE COLUMNS('^dl_') IS NOT NULL
), versions AS (
    SELECT * EXCLUDE (content), list_sort(list(content)) AS version FROM contents GROUP BY ALL
)
SELECT * EXCLUDE (dl_filename, version), count(*) AS file_count, count(DISTINCT version) AS version_count
FROM versions
GROUP BY ALL
HAVING version_count > 1

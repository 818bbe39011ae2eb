WITH run_dates AS (
    SELECT record_date, lag(record_date) OVER (ORDER BY record_date) AS previous_date
    FROM (SELECT DISTINCT record_date FROM published_details)
), links AS (
    SELECT
        run_dates.*, earlier.customer_id AS old_id, later.customer_id AS new_id,
        count(DISTINCT (dl_filename, dl_line_no)) AS shared_lines
    FROM published_details AS earlier
    JOIN published_details AS later USING (dl_filename, dl_line_no)
    JOIN run_dates ON run_dates.record_date = later.record_date AND previous_date = earlier.record_date
    GROUP BY ALL
), partners AS (
    SELECT
        *, count(*) OVER (PARTITION BY record_date, old_id) > 1 AS splits,
        count(*) OVER (PARTITION BY record_date, new_id) > 1 AS merges
    FROM links
)
SELECT
    * EXCLUDE (splits, merges),
    if(splits, if(merges, 'many_to_many', 'split'), if(merges, 'merge', 'one_to_one')) AS relation
FROM partners

WITH daily AS (
    SELECT
        dl_file_prefix, make_timestamp(epoch_us(dl_file_timestamp))::DATE AS file_date, count(*) AS row_count,
        count(*) FILTER (upper(trim(coalesce(addr_locality_code, ''), ' ')) IN ('', '-', '.', 'NULL')) AS bad_count
    FROM raw_location
    WHERE dl_file_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT
    today.*, today.bad_count / today.row_count AS bad_rate, sum(past.bad_count) / sum(past.row_count) AS baseline_rate,
    coalesce(
        today.row_count >= 20 AND today.bad_count * sum(past.row_count) > 3 * sum(past.bad_count) * today.row_count,
        false
    ) AS alert
FROM daily AS today
LEFT JOIN daily AS past
    ON past.dl_file_prefix IS NOT DISTINCT FROM today.dl_file_prefix
    AND today.file_date - past.file_date BETWEEN 1 AND 14
GROUP BY today.dl_file_prefix, today.file_date, today.row_count, today.bad_count

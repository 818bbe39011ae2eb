-- uses: email_match
WITH instants AS (
    SELECT email_id AS email, dl_file_timestamp AS instant, count(*) AS records
    FROM email_match
    WHERE dl_file_timestamp IS NOT NULL AND dl_file_prefix IS NOT NULL AND dl_line_no IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT *, instant > lag(instant) OVER (PARTITION BY email ORDER BY instant) + INTERVAL 6 HOURS AS follows_gap
    FROM instants
), bursts AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY email ORDER BY instant) AS burst FROM gaps
)
SELECT email, min(instant) AS burst_start, max(instant) AS burst_end, sum(records)::BIGINT AS record_count
FROM bursts
GROUP BY email, burst
HAVING record_count >= 3

-- uses: dated_identities
WITH stretches AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY who ORDER BY run_no) AS stretch FROM dated_identities
), periods AS (
    SELECT who, min(record_date) AS valid_from, last(next_date ORDER BY run_no) AS valid_to, count(*) AS snapshot_count
    FROM stretches
    GROUP BY who, stretch
)
SELECT who.*, valid_from, valid_to, valid_to IS NULL AS is_current, snapshot_count FROM periods

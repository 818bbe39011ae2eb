-- uses: reconciled_records
WITH identities AS (
    SELECT uniq_string_key, COLUMNS('^std_'), count(*) AS own_rows FROM reconciled_records GROUP BY ALL
)
SELECT
    * EXCLUDE (own_rows), count(*) OVER same_key AS identity_count, own_rows,
    (sum(own_rows) OVER same_key - own_rows)::BIGINT AS foreign_rows
FROM identities
WINDOW same_key AS (PARTITION BY uniq_string_key)
QUALIFY identity_count > 1

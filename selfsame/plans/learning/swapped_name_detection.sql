-- uses: entered_names
WITH names AS (
    SELECT first_name, last_name, count(*) AS row_count FROM entered_names GROUP BY ALL
), weighed AS (
    SELECT
        *,
        (SELECT 1 + count(*) FROM names WHERE last_name = own.first_name)
            * (SELECT 1 + count(*) FROM names WHERE first_name = own.last_name) AS if_swapped,
        (SELECT 1 + count(*) FROM names WHERE first_name = own.first_name)
            * (SELECT 1 + count(*) FROM names WHERE last_name = own.last_name) AS as_entered
    FROM names AS own
)
SELECT first_name, last_name, if_swapped / as_entered AS swap_odds, row_count
FROM weighed
WHERE if_swapped >= 10 * as_entered

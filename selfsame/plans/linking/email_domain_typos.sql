-- uses: email_match
WITH domains AS (
    SELECT std_email_domain AS name, count(*) AS uses FROM email_match WHERE name <> '' GROUP BY name
), pairs AS (
    SELECT rare.name AS a, rare.uses AS row_count, usual.name AS b, usual.uses AS suggested_rows
    FROM domains AS rare JOIN domains AS usual ON usual.uses >= 20 * rare.uses
    WHERE abs(length(a) - length(b)) <= 1
)
SELECT a AS std_email_domain, row_count, b AS suggested_domain, suggested_rows
FROM pairs
WHERE list_bool_or([
    left(a, i) = left(b, i) AND (
        a[i + 2:] IN (b[i + 1:], b[i + 2:]) OR a[i + 1:] = b[i + 2:]
        OR a[i + 2] || a[i + 1] || a[i + 3:] = b[i + 1:]
    )
    FOR i IN range(length(a) + 1)
])
QUALIFY row_number() OVER (PARTITION BY a ORDER BY suggested_rows DESC, b) = 1

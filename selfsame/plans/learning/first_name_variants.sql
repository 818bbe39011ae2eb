-- uses: entered_names
WITH held AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM entered_names WHERE user_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY user_id, last_name) <= 2
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY first_name) AS holders FROM held
)
SELECT
    rare.first_name AS variant, usual.first_name AS usual_name, count(*) AS support,
    support / rare.holders AS confidence, support >= 3 AND 4 * support >= rare.holders AS accepted
FROM counted AS rare JOIN counted AS usual USING (user_id, last_name)
WHERE (-usual.holders, usual.first_name) < (-rare.holders, rare.first_name)
GROUP BY variant, usual_name, rare.holders

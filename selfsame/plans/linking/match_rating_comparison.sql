WITH surnames AS (
    SELECT std_email_id, std_lname, count(*) AS uses, regexp_extract_all(std_lname, '[^ \t\n\v\f\r]') AS letters
    FROM published_customers
    WHERE std_email_id <> '' AND std_lname <> ''
    GROUP BY std_email_id, std_lname
), coded AS (
    SELECT
        *, list_filter(letters, lambda letter, i: i = 1 OR NOT contains('AEIOU' || letters[i - 1], letter)) AS kept,
        if(len(kept) > 6, kept[:3] || kept[-3:], kept) AS sounds,
        row_number() OVER (PARTITION BY std_email_id ORDER BY uses DESC, std_lname) = 1 AS is_lead
    FROM surnames
), pairs AS (
    SELECT
        std_email_id, own.std_lname, main.std_lname AS lead_name, own.sounds AS a, main.sounds AS b,
        list_reverse(list_filter(own.sounds, lambda sound, i: sound IS DISTINCT FROM main.sounds[i])) AS rest_a,
        list_reverse(list_filter(main.sounds, lambda sound, i: sound IS DISTINCT FROM own.sounds[i])) AS rest_b
    FROM coded AS own JOIN coded AS main USING (std_email_id)
    WHERE main.is_lead AND NOT own.is_lead
)
SELECT
    std_email_id, std_lname, lead_name,
    coalesce(array_to_string(a, ''), '') AS code, coalesce(array_to_string(b, ''), '') AS lead_code,
    CASE WHEN abs(len(a) - len(b)) < 3 THEN
        6 - greatest(len(rest_a), len(rest_b)) + len(list_filter(rest_a, lambda sound, i: sound = rest_b[i]))
    END::INT AS rating,
    coalesce(rating >= 2 + len([most FOR most IN [4, 7, 11] IF len(a) + len(b) <= most]), false) AS sounds_alike
FROM pairs

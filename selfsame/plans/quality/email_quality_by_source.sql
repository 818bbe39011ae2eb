WITH emails AS (
    SELECT
        dl_file_prefix, lower(trim(email_id, ' ')) AS email,
        [trim(piece, ' ') FOR piece IN string_split(email, '@')] AS pieces,
        regexp_full_match(translate(pieces[1], '.,*"-_!', ''), '[0-9]+') AS starts_numeric
    FROM raw_contact
), classes AS (
    SELECT dl_file_prefix, CASE
        WHEN email IS NULL OR email IN ('', 'null') THEN 'missing'
        WHEN len(pieces) = 1 AND starts_numeric THEN 'number'
        WHEN len(pieces) = 1 THEN 'no_at'
        WHEN len(pieces) > 2 THEN 'many_at'
        WHEN list_contains(pieces, '') THEN 'empty_side'
        WHEN starts_numeric THEN 'numeric_local'
        ELSE 'ok'
    END AS email_class, count(*) AS row_count
    FROM emails
    GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY dl_file_prefix) AS share FROM classes

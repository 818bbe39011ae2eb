WITH sorted AS (
    SELECT *, row_number() OVER (
        PARTITION BY record_date ORDER BY std_lname, std_fname NULLS FIRST, std_post_code NULLS FIRST, customer_id
    ) AS place
    FROM published_customers
    WHERE std_lname <> ''
)
SELECT
    a.record_date, a.customer_id AS id_a, b.customer_id AS id_b, gap,
    coalesce(a.std_title = nullif(b.std_title, ''), false) AS same_title,
    coalesce(a.std_fname = nullif(b.std_fname, ''), false) AS same_fname,
    coalesce(a.std_mnames = nullif(b.std_mnames, ''), false) AS same_mnames,
    coalesce(a.std_addr_lines = nullif(b.std_addr_lines, ''), false) AS same_addr_lines,
    coalesce(a.std_post_code = nullif(b.std_post_code, ''), false) AS same_post_code,
    coalesce(a.std_email_id = nullif(b.std_email_id, ''), false) AS same_email_id
FROM (SELECT *, unnest([1, 2, 3]) AS gap FROM sorted) AS a
JOIN sorted AS b ON b.record_date = a.record_date AND b.place = a.place + gap

-- uses: reconciled_rows
WITH RECURSIVE numbered AS (
    SELECT *, dense_rank() OVER (
        ORDER BY std_title, std_lname, std_fname, std_mnames, std_addr_lines, std_post_code, std_email_id
    ) AS id
    FROM reconciled_rows
), identities AS (
    SELECT DISTINCT
        id, std_lname, nullif(std_email_id, '') AS email,
        count(DISTINCT nullif(std_lname, '')) OVER (PARTITION BY std_email_id) > 5 AS is_hub,
        if(std_lname <> '' AND std_fname <> '' AND std_post_code <> '', [std_lname, std_fname, std_post_code], NULL) AS name
    FROM numbered
), links AS (
    SELECT a.id AS from_id, b.id AS to_id FROM identities AS a JOIN identities AS b USING (email) WHERE NOT a.is_hub
    UNION SELECT a.id, b.id FROM identities AS a JOIN identities AS b USING (name)
), reach AS (
    SELECT id, id AS from_id FROM identities WHERE std_lname IS NOT NULL OR NOT is_hub
    UNION SELECT id, to_id FROM reach JOIN links USING (from_id)
), visits AS (
    SELECT
        person, dl_file_timestamp, dl_file_prefix,
        date_trunc('week', make_timestamp(epoch_us(dl_file_timestamp)))::DATE AS active_week
    FROM numbered JOIN (SELECT id, min(from_id) AS person FROM reach GROUP BY id) USING (id)
    WHERE dl_file_timestamp IS NOT NULL AND dl_file_prefix IS NOT NULL AND dl_line_no IS NOT NULL
), firsts AS (
    SELECT DISTINCT ON (person) person, active_week AS cohort_week, dl_file_prefix AS first_source
    FROM visits
    ORDER BY person, dl_file_timestamp, dl_file_prefix
)
SELECT
    cohort_week, first_source, active_week, cohort_size, count(DISTINCT person) AS active_people,
    count(DISTINCT person) FILTER (dl_file_prefix <> first_source) AS other_source_people,
    active_people / cohort_size AS retention
FROM visits
JOIN (SELECT *, count(*) OVER (PARTITION BY cohort_week, first_source) AS cohort_size FROM firsts) USING (person)
GROUP BY cohort_week, first_source, active_week, cohort_size

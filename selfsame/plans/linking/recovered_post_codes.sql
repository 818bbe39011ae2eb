-- uses: standard_addresses
WITH addresses AS (
    SELECT
        dl_file_timestamp, dl_file_prefix, dl_line_no, replace(std_addr_lines, ' ', '') AS address_key,
        coalesce(std_post_code, '') IN ('', '-', '.', 'NULL') AS is_dropped,
        trim(regexp_replace(regexp_replace(std_post_code, '[.*''"/!]', '', 'g'), '[\s\x0B\xA0,]+', ' ', 'g'), ' ') AS tidy
    FROM standard_addresses
    WHERE dl_file_timestamp IS NOT NULL AND dl_file_prefix IS NOT NULL AND dl_line_no IS NOT NULL AND address_key <> ''
), ballots AS (
    SELECT dl_file_timestamp, dl_file_prefix, dl_line_no, address_key, replace(tidy, ' ', '') AS code, min(tidy) AS spelling
    FROM addresses
    WHERE regexp_matches(tidy, '[1-9]')
    GROUP BY ALL
), spellings AS (
    SELECT
        address_key, spelling, sum(count(*)) OVER (PARTITION BY address_key, code)::BIGINT AS support,
        sum(count(*)) OVER (PARTITION BY address_key) AS votes
    FROM ballots
    GROUP BY address_key, code, spelling
    QUALIFY row_number() OVER (PARTITION BY address_key, code ORDER BY count(*) DESC, spelling) = 1
)
SELECT DISTINCT
    dl_file_timestamp, dl_file_prefix, dl_line_no, address_key, spelling AS suggested_post_code, support,
    support / votes AS confidence
FROM addresses JOIN spellings USING (address_key)
WHERE is_dropped AND support * 3 >= votes * 2

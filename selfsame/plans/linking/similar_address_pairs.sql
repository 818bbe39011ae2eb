-- uses: location_match
WITH addresses AS (
    SELECT
        *, list_distinct([word FOR word IN string_split(std_addr_lines, ' ') IF word <> '']) AS words,
        list_sort([word FOR word IN words IF regexp_matches(word, '[0-9]')]) AS numbers
    FROM (SELECT DISTINCT std_post_code, std_addr_lines FROM location_match)
), pairs AS (
    SELECT
        std_post_code, a.std_addr_lines AS address_a, b.std_addr_lines AS address_b,
        len(list_intersect(a.words, b.words)) AS in_both, len(list_distinct(a.words || b.words)) AS in_either
    FROM addresses AS a JOIN addresses AS b USING (std_post_code, numbers)
    WHERE address_a < address_b AND len(numbers) > 0
)
SELECT std_post_code, address_a, address_b, in_both / in_either AS similarity
FROM pairs
WHERE 5 * in_both >= 3 * in_either

-- uses: reconciled_rows
WITH known AS (
    SELECT DISTINCT dl_file_prefix AS source, list_value(*COLUMNS('^std_')) AS who FROM reconciled_rows
), sizes AS (
    SELECT source, count(*) AS customers FROM known GROUP BY source
), pairs AS (
    SELECT
        a.source AS source_a, b.source AS source_b, a.customers AS customers_a, b.customers AS customers_b,
        (SELECT count(*) FROM known AS x JOIN known AS y USING (who) WHERE x.source = a.source AND y.source = b.source)
            AS shared_customers
    FROM sizes AS a JOIN sizes AS b ON a.source < b.source
)
SELECT *, shared_customers / (customers_a + customers_b - shared_customers) AS jaccard FROM pairs

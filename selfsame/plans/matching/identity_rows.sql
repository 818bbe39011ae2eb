-- uses: reconciled_rows
SELECT COLUMNS('^std_'), count(*) AS detail_rows FROM reconciled_rows GROUP BY ALL

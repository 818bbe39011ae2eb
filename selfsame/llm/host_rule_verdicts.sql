-- uses: document_counts
WITH judged AS (
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * word_chars OR 100 * n_dup_lines > 30 * n_lines AS rule_failed
    FROM document_counts
), hosts AS (
    SELECT host, count(*) AS size, count_if(rule_failed) AS failures FROM judged WHERE host IS NOT NULL GROUP BY host
), moments AS (
    SELECT avg(failures / size) AS mean, var_samp(failures / size) AS spread, avg(1 / size) AS luck FROM hosts
), prior AS (
    SELECT mean, CASE WHEN spread > 0 AND luck < 1 THEN (spread / (mean * (1 - mean)) - luck) / (1 - luck) END AS rho,
           CASE WHEN rho > 0 THEN least(greatest(1 / rho - 1, 2), 1000) ELSE 1000 END AS strength
    FROM moments
), verdicts AS (
    SELECT host, (failures + mean * strength) / (size + strength) AS host_failure_rate,
           1 - host_failure_rate < 0.5 * (1 - mean) AS rejected
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND rejected IS NOT TRUE AS kept, host, host_failure_rate, rejected IS TRUE AS host_rejected
FROM judged LEFT JOIN verdicts USING (host)

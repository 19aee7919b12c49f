-- Verdicts of the repeated-ISBN, date and copy-count checks over the landed rows.
WITH judged AS (
    SELECT regexp_replace(date_publication, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS d,
           regexp_replace(nb_exemplaires, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS n,
           CASE WHEN isbn IS NULL OR isbn = '' THEN NULL ELSE isbn END AS k
    FROM holdings
), keys AS (
    SELECT k, COUNT(*) AS c FROM judged GROUP BY k
), checks AS (
    SELECT 'duplicate_isbns' AS "check", (SELECT COUNT(*) FROM holdings) AS n_rows,
           (SELECT COALESCE(SUM(c), 0) FROM keys WHERE c > 1) AS n_invalid
    UNION ALL
    SELECT 'dates', COUNT(*),
           COUNT(*) FILTER (WHERE d IS NOT NULL AND d <> '' AND NOT (regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(d AS DATE) IS NOT NULL))
    FROM judged
    UNION ALL
    SELECT 'copy_counts', COUNT(*),
           COUNT(*) FILTER (WHERE NOT COALESCE(regexp_full_match(n, '[+-]?[0-9]+') AND TRY_CAST(n AS INTEGER) IS NOT NULL, FALSE))
    FROM judged
)
SELECT "check", CAST(n_rows AS BIGINT) AS n_rows, CAST(n_invalid AS BIGINT) AS n_invalid, n_invalid = 0 AS ok FROM checks

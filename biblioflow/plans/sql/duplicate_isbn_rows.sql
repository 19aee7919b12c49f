-- Rows whose stored ISBN (NULL and '' pooled) occurs at least twice.
WITH keyed AS (
    SELECT row_order, isbn, CASE WHEN isbn IS NULL OR isbn = '' THEN NULL ELSE isbn END AS k FROM holdings
), counts AS (
    SELECT k, COUNT(*) AS n_rows FROM keyed GROUP BY k HAVING COUNT(*) > 1
)
SELECT CAST(keyed.row_order AS BIGINT) AS row_order, keyed.isbn, CAST(counts.n_rows AS BIGINT) AS n_rows
FROM keyed JOIN counts ON keyed.k IS NOT DISTINCT FROM counts.k

-- Manifest of the landed lines per source file.
SELECT source_file, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(MIN(row_order) AS BIGINT) AS first_row_order, CAST(MAX(row_order) AS BIGINT) AS last_row_order
FROM holdings GROUP BY source_file

-- Landed rows with a present but invalid date, or a count that is not a strict integer.
WITH flagged AS (
    SELECT row_order, date_publication, nb_exemplaires,
           regexp_replace(date_publication, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS d,
           regexp_replace(nb_exemplaires, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS n
    FROM holdings
), judged AS (
    SELECT row_order, date_publication, nb_exemplaires,
           COALESCE(d IS NOT NULL AND d <> '' AND NOT (regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(d AS DATE) IS NOT NULL), FALSE) AS bad_date,
           COALESCE(NOT (regexp_full_match(n, '[+-]?[0-9]+') AND TRY_CAST(n AS INTEGER) IS NOT NULL), TRUE) AS bad_count
    FROM flagged
)
SELECT CAST(row_order AS BIGINT) AS row_order, date_publication, nb_exemplaires, bad_date, bad_count
FROM judged WHERE bad_date OR bad_count

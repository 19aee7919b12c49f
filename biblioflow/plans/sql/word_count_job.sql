-- Occurrences of every distinct token over all stored lines.
WITH words AS (
    SELECT unnest(list_filter(regexp_split_to_array(regexp_replace(value, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda w: w <> '')) AS word
    FROM text_lines
)
SELECT word, CAST(COUNT(*) AS BIGINT) AS count FROM words GROUP BY word

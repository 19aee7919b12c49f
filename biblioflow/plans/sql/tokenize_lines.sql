-- One row per white-space-separated token of each stored line, numbered from 1.
WITH split AS (
    SELECT line_id,
           list_filter(regexp_split_to_array(regexp_replace(value, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda w: w <> '') AS words
    FROM text_lines
)
SELECT CAST(line_id AS BIGINT) AS line_id, CAST(position AS INTEGER) AS position, words[position] AS word
FROM split, LATERAL (SELECT unnest(range(1, len(words) + 1)) AS position)

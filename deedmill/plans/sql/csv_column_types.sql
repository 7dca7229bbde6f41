-- uses: csv_lines, csv_records
WITH columns AS (
    SELECT DISTINCT file_path, city, unnest(texts) AS name FROM csv_lines WHERE line_num = 1
), scopes AS (
    SELECT DISTINCT unnest([file_path, city]) AS scope, name FROM columns
), cells AS (
    SELECT scope, name, line_num, texts[list_position(header, name)] AS text
    FROM scopes LEFT JOIN (
        SELECT *, unnest([file_path, city]) AS scope FROM csv_records WHERE rejection IS NULL
    ) USING (scope)
), types AS (
    SELECT scope, name, count(text) AS filled, count(line_num) - count(text) AS missing,
        CASE
            WHEN filled = 0 THEN 'empty'
            WHEN missing = 0 AND bool_and(regexp_full_match(text, '[+-]?\d{1,18}')) THEN 'integer'
            WHEN bool_and(regexp_full_match(text, '[+-]?\d+(\.\d+)?')) THEN 'float'
            ELSE 'text'
        END AS type
    FROM cells
    GROUP BY scope, name
)
SELECT file_path, c.name AS header, f.filled, f.missing, f.type AS file_type, t.type AS city_type
FROM columns c
JOIN types f ON f.scope = c.file_path AND f.name = c.name
JOIN types t ON t.scope = c.city AND t.name = c.name

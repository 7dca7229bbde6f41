-- uses: csv_lines, csv_records
WITH files AS (
    SELECT 'file' AS level, h.city, h.neighborhood || '.csv' AS file_name, 1::BIGINT AS files,
        count(r.line_num) - count(rejection) AS records, count(rejection) AS rejected,
        coalesce(h.texts, []) AS headers
    FROM csv_lines h LEFT JOIN csv_records r USING (file_path)
    WHERE h.line_num = 1
    GROUP BY ALL
)
SELECT * FROM files
UNION ALL
SELECT 'city', city, NULL, count(*), sum(records)::BIGINT, sum(rejected)::BIGINT,
    list_sort(list_distinct(flatten(list(headers)) || ['שכונה']))
FROM files
GROUP BY city

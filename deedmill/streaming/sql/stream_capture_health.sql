SELECT coalesce(city, 'unknown') AS city, date_trunc('hour', captured_at) AS hour_start,
    count(*) AS pages, count(*) FILTER (page_num = 1) AS visits_started,
    count(*) FILTER (loaded IS NOT TRUE OR coalesce(html, '') = '') AS failed,
    count(*) FILTER (page_num > 100) AS over_cap,
    failed / count(*) AS failure_rate
FROM (SELECT DISTINCT * FROM page_captures) LEFT JOIN neighborhoods USING (neighborhood)
GROUP BY 1, 2

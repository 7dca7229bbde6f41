WITH cleaned AS (
    SELECT run_id, neighborhood,
        list_transform([deal_date, parcel], lambda t: regexp_replace(
            regexp_replace(t, '[\x{200E}\x{200F}]', '', 'g'),
            '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
        )) AS texts
    FROM deal_records WHERE tx_idx = 0
), parsed AS (
    SELECT run_id, neighborhood,
        CASE WHEN regexp_full_match(texts[1], '\d\d/\d\d/(19|20)\d\d')
            THEN try_strptime(texts[1], '%d/%m/%Y')::DATE
        END AS sold,
        CASE WHEN regexp_full_match(texts[2], '\d{1,9}-\d{1,9}-\d{1,9}')
            THEN string_split(texts[2], '-')::BIGINT[]
        END AS parts
    FROM cleaned
), held AS (
    FROM parsed WHERE sold IS NOT NULL AND parts[1] > 0
), sales AS (
    SELECT neighborhood, parts, sold, min(run_id) AS first_run_id FROM held GROUP BY ALL
), visits AS (
    SELECT run_id, neighborhood, min(captured_at)::DATE AS day
    FROM deal_records GROUP BY run_id, neighborhood
    QUALIFY run_id < max(run_id) OVER (PARTITION BY neighborhood)
)
SELECT coalesce(city, 'unknown') AS city, ((day - sold) // 30)::INTEGER AS age_months,
    count(*) AS due, count(*) FILTER (first_run_id <= run_id) AS known, known / due AS completeness
FROM visits
JOIN (SELECT run_id, neighborhood, min(sold) AS oldest FROM held GROUP BY ALL) USING (run_id, neighborhood)
JOIN sales USING (neighborhood)
LEFT JOIN neighborhoods USING (neighborhood)
WHERE sold > oldest AND sold <= day
GROUP BY 1, 2

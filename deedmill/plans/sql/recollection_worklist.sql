-- uses: accepted_pages
WITH last_runs AS (
    SELECT neighborhood, site_id, city, max(run_id) AS run_id
    FROM neighborhoods LEFT JOIN page_captures USING (neighborhood)
    GROUP BY ALL
), last_visits AS (
    SELECT r.*, count(*) FILTER (status = 'accepted') AS page_num
    FROM last_runs r LEFT JOIN accepted_pages USING (run_id, neighborhood)
    GROUP BY ALL
)
SELECT DISTINCT neighborhood, run_id AS last_run_id, v.page_num AS pages,
    CASE
        WHEN run_id IS NULL THEN 'never'
        WHEN v.page_num = 0 THEN 'failed'
        WHEN NOT next_enabled THEN 'complete'
        WHEN v.page_num = 100 THEN 'capped'
        ELSE 'unfinished'
    END AS state,
    CASE WHEN state <> 'complete' THEN coalesce(
        'https://deals.example/?view=neighborhood&id=' || site_id || '&page=deals',
        city || ' ' || neighborhood
    ) END AS request
FROM last_visits v LEFT JOIN page_captures USING (run_id, neighborhood, page_num)

WITH pages AS (
    SELECT DISTINCT run_id, neighborhood, page_num, loaded IS TRUE AS loaded,
        next_enabled IS TRUE AS has_next,
        regexp_matches(
            regexp_replace(
                coalesce(html, ''),
                '(?is)<!--.*?(-->|$)|<script\b.*?(</script|$)|<style\b.*?(</style|$)', '', 'g'
            ),
            '<[a-zA-Z][^>]*\s(?i:class)\s*=\s*('
                || '("([^"]*\s)?mainTable(\s[^"]*)?"|''([^'']*\s)?mainTable(\s[^'']*)?'')[^>]*'
                || '|mainTable(\s[^>]*)?)>'
        ) AS has_table
    FROM page_captures
)
SELECT run_id, neighborhood, page_num,
    CASE
        WHEN page_num NOT BETWEEN 1 AND 100 THEN 'out_of_range'
        WHEN page_num::BIGINT - 1 > (
            SELECT count(*) FROM pages e
            WHERE e.run_id = p.run_id AND e.neighborhood = p.neighborhood
                AND e.page_num >= 1 AND e.page_num < p.page_num
                AND e.loaded AND e.has_table AND e.has_next
        ) THEN 'unreached'
        WHEN NOT loaded THEN 'not_loaded'
        WHEN NOT has_table THEN 'no_table'
        ELSE 'accepted'
    END AS status
FROM pages p

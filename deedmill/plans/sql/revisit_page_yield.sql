-- uses: keyed_records, dedup_first_wins
WITH pages AS (
    SELECT run_id, neighborhood, page_num
    FROM keyed_records
    GROUP BY 1, 2, 3
    QUALIFY run_id > min(run_id) OVER (PARTITION BY neighborhood, page_num)
), yields AS (
    SELECT run_id, neighborhood, page_num, count(key_hash) AS added
    FROM pages LEFT JOIN dedup_first_wins USING (run_id, neighborhood, page_num)
    GROUP BY ALL
)
SELECT page_num, count(*) AS rereads, count(*) FILTER (added > 0) AS fruitful,
    sum(added)::BIGINT AS new_deals, new_deals / count(*) AS new_deals_per_read
FROM yields
GROUP BY page_num

-- uses: consolidate_deal_sources
SELECT neighborhood, count(*) FILTER (in_csv AND in_checkpoint) AS in_both,
    count(*) FILTER (NOT in_checkpoint) AS csv_only,
    count(*) FILTER (NOT in_csv) AS checkpoint_only,
    CASE
        WHEN NOT bool_or(in_csv) THEN 'no_csv'
        WHEN NOT bool_or(in_checkpoint) THEN 'no_checkpoint'
        WHEN csv_only = 0 AND checkpoint_only = 0 THEN 'equal'
        WHEN csv_only = 0 THEN 'csv_behind'
        WHEN checkpoint_only = 0 THEN 'checkpoint_behind'
        ELSE 'diverged'
    END AS status
FROM consolidate_deal_sources
WHERE in_csv OR in_checkpoint
GROUP BY neighborhood

-- uses: validate_listing_rows, deals_with_history
WITH outcomes AS (
    SELECT run_id, neighborhood, count(DISTINCT page_num) AS pages, count(*) AS rows_read,
        count(*) FILTER (outcome = 'out_of_range') AS out_of_range,
        count(*) FILTER (outcome = 'header') AS headers,
        count(*) FILTER (outcome = 'error') AS errors,
        count(*) FILTER (outcome = 'no_arrow') AS no_arrow,
        count(*) FILTER (outcome = 'no_detail') AS no_detail,
        count(*) FILTER (outcome = 'complete') AS complete
    FROM validate_listing_rows
    GROUP BY ALL
)
SELECT o.*, count(tx_idx) AS records, count(*) FILTER (tx_idx > 0) AS earlier_deals
FROM outcomes o LEFT JOIN deals_with_history USING (run_id, neighborhood)
GROUP BY ALL

-- uses: keyed_records, typed_deals
WITH usable AS (
    SELECT *, lag(price) OVER by_price AS below
    FROM typed_deals
    JOIN (SELECT neighborhood, key_hash, max(run_id) AS last_run_id FROM keyed_records GROUP BY ALL)
        USING (neighborhood, key_hash)
    WHERE block IS NOT NULL AND deal_date IS NOT NULL AND price IS NOT NULL
    WINDOW by_price AS (PARTITION BY block, lot, unit, deal_date ORDER BY price)
), chained AS (
    SELECT *, row_number() OVER (ORDER BY last_run_id DESC, neighborhood, key_hash) AS rank,
        count_if(below IS NULL OR 100 * (price - below) > below)
            OVER (PARTITION BY block, lot, unit, deal_date ORDER BY price) AS chain
    FROM usable
), sales AS (
    SELECT arg_min(COLUMNS(['neighborhood', 'key_hash']), rank), block, lot, unit, deal_date,
        arg_min(price, rank) AS price,
        arg_min(COLUMNS('^(address|area_sqm|property_type|rooms|floor|year_built|building_floors)$'), rank),
        count(*) AS deals
    FROM chained
    GROUP BY block, lot, unit, deal_date, chain
)
SELECT coalesce(city, 'unknown') AS city, s.* EXCLUDE (deals), price / area_sqm AS unit_price, deals
FROM sales s LEFT JOIN neighborhoods USING (neighborhood)

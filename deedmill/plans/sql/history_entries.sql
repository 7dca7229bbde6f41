-- Each usable row's own deal and all its (date, price) pairs, with whether each rule reads them.
-- uses: stripped_rows, validate_listing_rows
WITH entries AS (
    SELECT run_id, neighborhood, page_num, row_idx, n::INTEGER AS tx_idx,
        CASE WHEN n > 0 THEN detail[7 + 2 * n] END AS day,
        CASE WHEN n > 0 THEN detail[8 + 2 * n] END AS amount
    FROM (SELECT *, unnest(range((len(detail) - 6) // 2)) AS n FROM stripped_rows)
    WHERE outcome IN ('no_detail', 'complete')
)
SELECT run_id, neighborhood, page_num, row_idx, tx_idx, address, area_sqm,
    coalesce(nullif(day, ''), deal_date) AS deal_date, coalesce(nullif(amount, ''), price) AS price,
    parcel, property_type, rooms, floor, year_built, price_per_sqm, building_floors,
    (day = '') IS TRUE AS date_borrowed,
    count(*) FILTER (day = '') OVER so_far = 0 AS by_date_rule,
    count(*) FILTER (day = '' AND amount = '') OVER so_far = 0 AS by_pair_rule
FROM entries JOIN validate_listing_rows USING (run_id, neighborhood, page_num, row_idx)
WINDOW so_far AS (PARTITION BY run_id, neighborhood, page_num, row_idx ORDER BY tx_idx)

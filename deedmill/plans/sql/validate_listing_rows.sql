-- uses: stripped_rows
SELECT run_id, neighborhood, page_num, row_idx, outcome, m[2] AS address, m[3] AS area_sqm,
    m[4] AS deal_date, m[5] AS price, m[6] AS parcel, m[7] AS property_type, m[8] AS rooms,
    m[9] AS floor, d[4] AS year_built, d[5] AS price_per_sqm, d[6] AS building_floors
FROM (
    SELECT *, CASE WHEN outcome IN ('no_detail', 'complete') THEN main END AS m,
        CASE WHEN outcome = 'complete' THEN detail END AS d
    FROM stripped_rows
)

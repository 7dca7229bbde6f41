-- uses: typed_deals
SELECT block, lot, unit, arg_min(neighborhood, place) AS neighborhood,
    arg_min(address, place) AS address, arg_min(property_type, place) AS property_type,
    arg_min(area_sqm, place) AS area_sqm, arg_min(rooms, place) AS rooms,
    arg_min(year_built, place) AS year_built, arg_min(price, place) AS last_price,
    min(deal_date) AS first_sold_on, max(deal_date) AS last_sold_on,
    count(DISTINCT deal_date) AS sale_days
FROM (
    SELECT *, row_number() OVER (
        ORDER BY deal_date DESC, price DESC NULLS LAST, neighborhood, key_hash
    ) AS place
    FROM typed_deals
    WHERE block IS NOT NULL AND deal_date IS NOT NULL
)
GROUP BY block, lot, unit

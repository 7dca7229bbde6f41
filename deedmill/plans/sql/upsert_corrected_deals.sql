-- uses: keyed_records, merge_new_deals
WITH newest AS (
    SELECT neighborhood, key_hash,
        arg_max(area_sqm, place) FILTER (area_sqm <> '') AS area_sqm,
        arg_max(property_type, place) FILTER (property_type <> '') AS property_type,
        arg_max(rooms, place) FILTER (rooms <> '') AS rooms,
        arg_max(floor, place) FILTER (floor <> '') AS floor,
        arg_max(year_built, place) FILTER (year_built <> '') AS year_built,
        arg_max(price_per_sqm, place) FILTER (price_per_sqm <> '') AS price_per_sqm,
        arg_max(building_floors, place) FILTER (building_floors <> '') AS building_floors
    FROM (SELECT *, [run_id, page_num, row_idx, tx_idx] AS place FROM keyed_records)
    GROUP BY neighborhood, key_hash
)
SELECT neighborhood, key_hash, m.address, coalesce(n.area_sqm, m.area_sqm) AS area_sqm,
    m.deal_date, m.price, m.parcel,
    coalesce(n.property_type, m.property_type) AS property_type,
    coalesce(n.rooms, m.rooms) AS rooms,
    coalesce(n.floor, m.floor) AS floor,
    coalesce(n.year_built, m.year_built) AS year_built,
    coalesce(n.price_per_sqm, m.price_per_sqm) AS price_per_sqm,
    coalesce(n.building_floors, m.building_floors) AS building_floors,
    CASE
        WHEN m.action = 'inserted' THEN 'inserted'
        WHEN coalesce(
            nullif(n.area_sqm, m.area_sqm), nullif(n.property_type, m.property_type),
            nullif(n.rooms, m.rooms), nullif(n.floor, m.floor), nullif(n.year_built, m.year_built),
            nullif(n.price_per_sqm, m.price_per_sqm), nullif(n.building_floors, m.building_floors)
        ) IS NULL THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM merge_new_deals m LEFT JOIN newest n USING (neighborhood, key_hash)

-- uses: dedup_first_wins, typed_deals
WITH cells AS (
    SELECT neighborhood,
        unnest([
            'address', 'area_sqm', 'deal_date', 'price', 'parcel', 'property_type', 'rooms',
            'floor', 'year_built', 'price_per_sqm', 'building_floors'
        ]) AS field,
        unnest([
            r.address, r.area_sqm, r.deal_date, r.price, r.parcel, r.property_type, r.rooms,
            r.floor, r.year_built, r.price_per_sqm, r.building_floors
        ]) AS text,
        unnest([
            t.address IS NULL, t.area_sqm IS NULL, t.deal_date IS NULL, t.price IS NULL,
            t.block IS NULL, t.property_type IS NULL, t.rooms IS NULL, t.floor IS NULL,
            t.year_built IS NULL, t.price_per_sqm IS NULL, t.building_floors IS NULL
        ]) AS has_no_value
    FROM dedup_first_wins r JOIN typed_deals t USING (neighborhood, key_hash)
)
SELECT neighborhood, field, count(*) - count(text) AS absent,
    count(*) FILTER (regexp_full_match(text, '[\x{200E}\x{200F}\t-\r\x1c-\x1f\x85\pZ]*')) AS blank,
    count(*) FILTER (NOT has_no_value) AS usable,
    count(*) - absent - blank - usable AS unusable,
    count(DISTINCT text) AS distinct_values, max(length(text))::INTEGER AS max_length
FROM cells
GROUP BY neighborhood, field

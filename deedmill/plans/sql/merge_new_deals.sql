-- uses: keyed_stored_deals, dedup_first_wins
SELECT *, 'kept' AS action FROM keyed_stored_deals
UNION ALL
SELECT neighborhood, key_hash, nullif(address, ''), nullif(area_sqm, ''), nullif(deal_date, ''),
    nullif(price, ''), nullif(parcel, ''), nullif(property_type, ''), nullif(rooms, ''),
    nullif(floor, ''), nullif(year_built, ''), nullif(price_per_sqm, ''),
    nullif(building_floors, ''), 'inserted'
FROM dedup_first_wins ANTI JOIN keyed_stored_deals USING (neighborhood, key_hash)

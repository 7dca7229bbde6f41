-- uses: checkpoint_records, latest_checkpoints, exported_deals, keyed_records
SELECT neighborhood, key_hash, nullif(address, '') AS address, nullif(area_sqm, '') AS area_sqm,
    nullif(deal_date, '') AS deal_date, nullif(price, '') AS price, nullif(parcel, '') AS parcel,
    nullif(property_type, '') AS property_type, nullif(rooms, '') AS rooms,
    nullif(floor, '') AS floor, nullif(year_built, '') AS year_built,
    nullif(price_per_sqm, '') AS price_per_sqm, nullif(building_floors, '') AS building_floors,
    bool_or(source = 1) OVER deal AS in_checkpoint,
    bool_or(source = 2) OVER deal AS in_csv,
    bool_or(source = 3) OVER deal AS in_records
FROM (
    SELECT *, 1 AS source FROM checkpoint_records SEMI JOIN latest_checkpoints USING (file_name)
    UNION ALL BY NAME SELECT *, 2 AS source FROM exported_deals
    UNION ALL BY NAME SELECT *, 3 AS source FROM keyed_records
)
WINDOW deal AS (PARTITION BY neighborhood, key_hash)
QUALIFY row_number() OVER (
    deal ORDER BY source, file_path, record_num, run_id, page_num, row_idx, tx_idx
) = 1

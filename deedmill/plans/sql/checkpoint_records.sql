-- The records of all readable checkpoints.
-- uses: parsed_checkpoints
SELECT file_name, neighborhood, record_num,
    r['כתובת'] AS address, r['מ"ר'] AS area_sqm, r['תאריך עסקה'] AS deal_date, r['מחיר'] AS price,
    r['גוש/חלקה/תת-חלקה'] AS parcel, r['סוג נכס'] AS property_type, r['חדרים'] AS rooms,
    r['קומה'] AS floor, r['שנת בנייה'] AS year_built, r['מחיר למ"ר'] AS price_per_sqm,
    r['קומות במבנה'] AS building_floors,
    md5(concat(address, '-', deal_date, '-', price, '-', parcel)) AS key_hash
FROM (
    SELECT file_name, neighborhood, generate_subscripts(data, 1) AS record_num,
        unnest(data)::MAP(VARCHAR, VARCHAR) AS r
    FROM parsed_checkpoints
)

-- The records that combining takes, with their fields by name.
-- uses: csv_records
SELECT file_path, modified_at,
    row_number() OVER (PARTITION BY file_path ORDER BY line_num) AS record_num, city,
    texts[list_position(header, 'כתובת')] AS address,
    texts[list_position(header, 'מ"ר')] AS area_sqm,
    texts[list_position(header, 'תאריך עסקה')] AS deal_date,
    texts[list_position(header, 'מחיר')] AS price,
    texts[list_position(header, 'גוש/חלקה/תת-חלקה')] AS parcel,
    texts[list_position(header, 'סוג נכס')] AS property_type,
    texts[list_position(header, 'חדרים')] AS rooms,
    texts[list_position(header, 'קומה')] AS floor,
    texts[list_position(header, 'שנת בנייה')] AS year_built,
    texts[list_position(header, 'מחיר למ"ר')] AS price_per_sqm,
    texts[list_position(header, 'קומות במבנה')] AS building_floors,
    neighborhood, md5(concat(address, '-', deal_date, '-', price, '-', parcel)) AS key_hash
FROM csv_records
WHERE rejection IS NULL

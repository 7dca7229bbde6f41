-- uses: exported_deals
WITH pieces AS (
    SELECT * REPLACE (
        regexp_extract(neighborhood, '(?s)^_?(.+?)(\.(v|part)\d+)?$', 1) AS neighborhood
    ),
    deal_date IS NOT NULL AND regexp_full_match(
        regexp_replace(parcel, '[\x{200E}\x{200F}]', '', 'g'),
        '[\t-\r\x1c-\x1f\x85\pZ]*\d{1,9}-\d{1,9}-\d{1,9}[\t-\r\x1c-\x1f\x85\pZ]*'
    ) AND regexp_matches(split_part(parcel, '-', 1), '[1-9]') AS is_identified
    FROM exported_deals
)
SELECT * EXCLUDE (file_path, modified_at, record_num, key_hash, is_identified), file_path,
    count(*) OVER same_deal AS copies
FROM pieces
WINDOW same_deal AS (
    PARTITION BY city, address, deal_date, price, parcel, if(is_identified, NULL, neighborhood)
)
QUALIFY row_number() OVER (same_deal ORDER BY modified_at DESC, file_path, record_num) = 1

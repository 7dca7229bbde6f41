-- uses: keyed_records
SELECT neighborhood, key_hash, coalesce(address, '') AS address,
    coalesce(deal_date, '') AS deal_date, coalesce(price, '') AS price,
    coalesce(parcel, '') AS parcel, count(*) AS sightings, min(place) = 1 AS kept
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY neighborhood, key_hash ORDER BY run_id, page_num, row_idx, tx_idx
    ) AS place
    FROM keyed_records
)
GROUP BY 1, 2, 3, 4, 5, 6
QUALIFY count(*) OVER (PARTITION BY neighborhood, key_hash) > 1

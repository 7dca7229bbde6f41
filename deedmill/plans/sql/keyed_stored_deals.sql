-- Each stored deal with its key.
SELECT neighborhood, md5(concat(address, '-', deal_date, '-', price, '-', parcel)) AS key_hash,
    * EXCLUDE (neighborhood)
FROM stored_deals

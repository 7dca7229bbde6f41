-- Each distinct deal record with its key.
SELECT DISTINCT * EXCLUDE (captured_at),
    md5(concat(address, '-', deal_date, '-', price, '-', parcel)) AS key_hash
FROM deal_records

-- uses: history_entries
SELECT *, md5(concat(address, '-', deal_date, '-', price, '-', parcel)) AS key_hash
FROM history_entries

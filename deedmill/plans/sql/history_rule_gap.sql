-- uses: keyed_history
SELECT run_id, neighborhood, page_num, row_idx, tx_idx, key_hash, address, deal_date, price, parcel,
    date_borrowed
FROM keyed_history ANTI JOIN (FROM keyed_history WHERE by_date_rule) USING (neighborhood, key_hash)
WHERE by_pair_rule
QUALIFY row_number() OVER (
    PARTITION BY neighborhood, key_hash ORDER BY run_id, page_num, row_idx, tx_idx
) = 1

-- uses: keyed_history, restore_seen_keys
SELECT * EXCLUDE (date_borrowed, by_date_rule, by_pair_rule)
FROM keyed_history ANTI JOIN restore_seen_keys USING (neighborhood, key_hash)
WHERE by_date_rule
QUALIFY row_number() OVER (
    PARTITION BY neighborhood, key_hash ORDER BY run_id, page_num, row_idx, tx_idx
) = 1

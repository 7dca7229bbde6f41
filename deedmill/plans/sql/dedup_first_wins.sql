-- uses: keyed_records
SELECT *, count(*) OVER (PARTITION BY neighborhood, key_hash) - 1 AS duplicates
FROM keyed_records
QUALIFY row_number() OVER (
    PARTITION BY neighborhood, key_hash ORDER BY run_id, page_num, row_idx, tx_idx
) = 1

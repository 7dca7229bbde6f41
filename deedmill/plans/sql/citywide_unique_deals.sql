-- uses: keyed_records
SELECT city, key_hash, neighborhood,
    * EXCLUDE (city, key_hash, neighborhood, run_id, page_num, row_idx, tx_idx),
    list_sort(list_distinct(list(neighborhood) OVER (PARTITION BY city, key_hash))) AS listed_in
FROM (
    SELECT r.*, coalesce(n.city, 'unknown') AS city
    FROM keyed_records r LEFT JOIN neighborhoods n USING (neighborhood)
)
QUALIFY row_number() OVER (
    PARTITION BY city, key_hash ORDER BY run_id, neighborhood, page_num, row_idx, tx_idx
) = 1

-- uses: keyed_records
WITH visits AS (
    SELECT run_id, neighborhood, count(*) AS records FROM keyed_records GROUP BY ALL
), known AS (
    SELECT v.run_id, v.neighborhood, v.records,
        count(DISTINCT r.key_hash) FILTER (r.run_id < v.run_id) AS existing,
        count(DISTINCT r.key_hash) AS total
    FROM visits v JOIN keyed_records r ON r.neighborhood = v.neighborhood AND r.run_id <= v.run_id
    GROUP BY ALL
)
SELECT run_id, neighborhood, records, existing, total - existing AS added,
    records - (total - existing) AS duplicates, total
FROM known

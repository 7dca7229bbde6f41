-- uses: parsed_checkpoints, checkpoint_records
WITH files AS (
    SELECT *, max(file_name) FILTER (format IS NOT NULL) OVER (PARTITION BY neighborhood) AS base
    FROM parsed_checkpoints
), extras AS (
    SELECT file_name, count(DISTINCT key_hash) AS keys
    FROM checkpoint_records
    ANTI JOIN (FROM checkpoint_records WHERE file_name IN (SELECT base FROM files))
        USING (neighborhood, key_hash)
    GROUP BY ALL
)
SELECT file_name, neighborhood,
    CASE
        WHEN format IS NULL THEN 'unreadable'
        WHEN file_name = base THEN 'base'
        WHEN keys IS NULL THEN 'superseded'
        ELSE 'needed'
    END AS verdict,
    CASE WHEN format IS NOT NULL THEN coalesce(keys, 0) END AS extra_keys,
    size_bytes
FROM files LEFT JOIN extras USING (file_name)

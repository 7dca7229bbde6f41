-- uses: parsed_checkpoints, checkpoint_records
WITH files AS (
    SELECT *, coalesce(
        (SELECT list(DISTINCT key_hash) FROM checkpoint_records WHERE file_name = p.file_name), []
    ) AS keys
    FROM checkpoint_files LEFT JOIN parsed_checkpoints p USING (file_name)
), counts AS (
    SELECT file_name, neighborhood, format,
        CASE WHEN format IS NOT NULL THEN len(data) END AS records,
        records - len(keys) AS repeated_records,
        CASE WHEN format = 'current' THEN stated_count END AS stated_count,
        CASE WHEN format = 'current' THEN len(list_intersect(keys, stored_keys)) END AS agreed,
        len(keys) - agreed AS missing_keys,
        len(stored_keys) - agreed AS orphan_keys
    FROM files
)
SELECT file_name,
    CASE
        WHEN neighborhood IS NULL THEN 'bad_name'
        WHEN format IS NULL THEN 'unreadable'
        WHEN format = 'legacy' THEN 'legacy'
        WHEN stated_count = records AND repeated_records = 0 AND missing_keys = 0
            AND orphan_keys = 0 THEN 'ok'
        ELSE 'inconsistent'
    END AS status,
    records, repeated_records, stated_count, missing_keys, orphan_keys
FROM counts

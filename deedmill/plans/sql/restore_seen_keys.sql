-- uses: parsed_checkpoints, checkpoint_records, latest_checkpoints
WITH latest AS (FROM parsed_checkpoints SEMI JOIN latest_checkpoints USING (file_name))
SELECT neighborhood, unnest(stored_keys) AS key_hash, 'stored' AS source
FROM latest
WHERE format = 'current'
UNION
SELECT neighborhood, key_hash, 'rebuilt'
FROM checkpoint_records JOIN latest USING (file_name, neighborhood)
WHERE format = 'legacy'

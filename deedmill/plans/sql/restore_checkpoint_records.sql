-- uses: checkpoint_records, latest_checkpoints
SELECT * EXCLUDE (file_name, key_hash)
FROM checkpoint_records SEMI JOIN latest_checkpoints USING (file_name)

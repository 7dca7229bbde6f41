-- uses: checkpoint_records, latest_checkpoints
SELECT neighborhood, key_hash, * EXCLUDE (neighborhood, key_hash, record_num)
FROM checkpoint_records
ANTI JOIN (FROM checkpoint_records SEMI JOIN latest_checkpoints USING (file_name))
    USING (neighborhood, key_hash)
QUALIFY row_number() OVER (
    PARTITION BY neighborhood, key_hash ORDER BY file_name DESC, record_num
) = 1

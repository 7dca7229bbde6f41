-- uses: restore_seen_keys, resume_collection
SELECT neighborhood, key_hash, 'checkpoint' AS origin, 0::BIGINT AS appended FROM restore_seen_keys
UNION ALL
SELECT neighborhood, key_hash, 'stream', 1 FROM resume_collection

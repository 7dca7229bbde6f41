-- uses: exported_deals
SELECT * EXCLUDE (file_path, modified_at, record_num, key_hash) FROM exported_deals

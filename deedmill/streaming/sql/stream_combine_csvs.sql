-- uses: exported_deals
SELECT * EXCLUDE (modified_at, key_hash) FROM exported_deals

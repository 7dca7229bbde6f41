-- uses: parsed_checkpoints, checkpoint_records
WITH sources AS (
    SELECT neighborhood, max(file_name) FILTER (format IS NOT NULL) AS source_file
    FROM parsed_checkpoints
    GROUP BY ALL
)
SELECT neighborhood, source_file,
    (SELECT format FROM parsed_checkpoints WHERE file_name = source_file) AS source_format,
    (
        SELECT count(*) FROM parsed_checkpoints p
        WHERE p.neighborhood = s.neighborhood AND file_name > coalesce(source_file, '')
    ) AS skipped_files,
    (SELECT count(DISTINCT key_hash) FROM checkpoint_records WHERE file_name = source_file)
        AS records,
    (
        SELECT count(*) - count(DISTINCT key_hash) FROM checkpoint_records
        WHERE file_name = source_file
    ) AS dropped
FROM sources s

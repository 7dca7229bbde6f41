-- Each well-named checkpoint with its records and stored keys. The format is null if unreadable.
WITH named AS (
    SELECT file_name, content, CASE WHEN json_valid(content) THEN content::JSON END AS document,
        unnest(regexp_extract(
            file_name, '(?s)^checkpoint_(.+)_(\d{8}_\d{6})_(\d{1,18})\.json$',
            ['neighborhood', 'stamp', 'counter']
        ))
    FROM checkpoint_files
), lists AS (
    SELECT *, CASE json_type(document)
        WHEN 'ARRAY' THEN document
        WHEN 'OBJECT' THEN if(json_exists(document, '$.data'), document -> '$.data', '[]'::JSON)
    END AS list
    FROM named
    WHERE neighborhood <> ''
)
SELECT file_name, neighborhood, stamp, counter::BIGINT AS counter,
    coalesce(strlen(content), 0) AS size_bytes,
    CASE WHEN json_type(list) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(list, '$[*]'))
        THEN if(json_type(document) = 'ARRAY', 'legacy', 'current')
    END AS format,
    if(format IS NULL, [], json_extract(list, '$[*]')) AS data,
    list_distinct(json_extract_string(document, '$.seen_hashes[*]')) AS stored_keys,
    try_cast(document ->> '$.record_count' AS BIGINT) AS stated_count
FROM lists

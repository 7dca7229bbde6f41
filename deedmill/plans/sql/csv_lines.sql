-- Every record of every export, the header as line 1; a file without any has one row of nulls.
WITH files AS (
    SELECT file_path, modified_at, split_part(file_path, '/', 1) AS city,
        split_part(file_path, '/', 2)[:-5] AS neighborhood,
        '(?:"(?:[^"]|"")*"?)?[^,\r\n]*' AS field,
        regexp_replace(content, '^\x{FEFF}', '') AS body,
        list_filter(regexp_extract_all(body, field || '(?:,' || field || ')*'), lambda l: l <> '')
            AS found,
        if(len(found) > 0, found, [NULL]) AS lines
    FROM csv_files
    WHERE regexp_full_match(file_path, '[^/]+/[^/]+\.csv')
), lines AS (
    SELECT file_path, modified_at, city, neighborhood, generate_subscripts(lines, 1) AS line_num,
        unnest(lines) AS line,
        regexp_extract_all(',' || unnest(lines), ',(' || field || ')', 1) AS raw
    FROM files
)
SELECT * EXCLUDE (raw),
    list_transform(raw, lambda f: if(
        f LIKE '"%',
        replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
            || regexp_replace(f, '^"(?:[^"]|"")*"?', ''),
        f
    )) AS texts,
    regexp_extract(raw[-1], '^"(?:[^"]|"")*') = nullif(raw[-1], '') AS is_unclosed
FROM lines

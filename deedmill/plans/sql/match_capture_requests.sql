WITH parameters AS (
    SELECT DISTINCT run_id, neighborhood, page_num, search_text,
        list_filter(
            string_split(regexp_extract(split_part(url, '#', 1), '(?s)\?(.*)', 1), '&'),
            lambda p: split_part(p, '=', 1) = 'id'
        )[1] AS id_parameter
    FROM page_captures
), requests AS (
    SELECT run_id, neighborhood, page_num, if(search_text IS NULL, 'id', 'search') AS mode,
        coalesce(search_text, id_parameter[4:]) AS requested
    FROM parameters
), matches AS (
    SELECT *, (
        SELECT min(n.neighborhood) FROM neighborhoods n
        WHERE r.requested = if(r.mode = 'id', n.site_id, n.city || ' ' || n.neighborhood)
    ) AS matched
    FROM requests r
)
SELECT *,
    CASE WHEN matched IS NULL THEN 'unknown' WHEN matched = neighborhood THEN 'ok' ELSE 'misfiled'
    END AS verdict
FROM matches

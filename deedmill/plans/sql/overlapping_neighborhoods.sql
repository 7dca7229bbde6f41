-- uses: keyed_records
WITH RECURSIVE listings AS (
    SELECT DISTINCT neighborhood, key_hash FROM keyed_records WHERE deal_date <> '' AND parcel <> ''
), links AS (
    SELECT a.neighborhood AS a, b.neighborhood AS b, key_hash
    FROM listings a JOIN listings b USING (key_hash)
    WHERE a.neighborhood <> b.neighborhood
), reach(neighborhood, other) AS (
    SELECT DISTINCT neighborhood, neighborhood FROM keyed_records
    UNION
    SELECT neighborhood, b FROM reach JOIN links ON other = a
), members AS (
    SELECT neighborhood, min(other) AS group_name, count(*) AS group_size FROM reach GROUP BY 1
)
SELECT m.*,
    (SELECT count(DISTINCT key_hash) FROM links WHERE a = m.neighborhood) AS shared_deals,
    (
        SELECT count(*) - count(DISTINCT key_hash)
        FROM listings JOIN members g USING (neighborhood)
        WHERE g.group_name = m.group_name
    ) AS group_surplus
FROM members m

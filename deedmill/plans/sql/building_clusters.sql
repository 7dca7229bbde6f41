-- uses: typed_deals
WITH RECURSIVE deals AS (
    SELECT neighborhood, [block, lot] AS site, address FROM typed_deals WHERE block IS NOT NULL
), links AS (
    SELECT DISTINCT neighborhood, a.site AS a, b.site AS b
    FROM deals a JOIN deals b USING (neighborhood, address)
), reach(neighborhood, site, other) AS (
    SELECT DISTINCT neighborhood, site, site FROM deals
    UNION
    SELECT r.neighborhood, site, b
    FROM reach r JOIN links l ON r.neighborhood = l.neighborhood AND other = a
), members AS (
    SELECT neighborhood, site, min(other) AS root FROM reach GROUP BY ALL
), clusters AS (
    SELECT neighborhood, root, count(DISTINCT site) AS lots, count(DISTINCT address) AS addresses,
        count(*) AS deals
    FROM deals JOIN members USING (neighborhood, site)
    GROUP BY ALL
)
SELECT neighborhood, site[1] AS block, site[2] AS lot, root[1] AS cluster_block,
    root[2] AS cluster_lot, lots, addresses, deals
FROM members JOIN clusters USING (neighborhood, root)

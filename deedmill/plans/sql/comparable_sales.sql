-- uses: city_deals
WITH sales AS (
    FROM city_deals
    WHERE block IS NOT NULL AND property_type IS NOT NULL AND deal_date IS NOT NULL
        AND unit_price IS NOT NULL
), chosen AS (
    SELECT s.neighborhood, s.key_hash, s.price, s.area_sqm, c.key_hash AS other, c.unit_price,
        row_number() OVER (
            PARTITION BY s.neighborhood, s.key_hash ORDER BY c.deal_date DESC, c.key_hash
        ) AS place
    FROM sales s LEFT JOIN sales c
        ON s.neighborhood = c.neighborhood AND s.block = c.block
        AND s.property_type = c.property_type AND (s.lot <> c.lot OR s.unit <> c.unit)
        AND s.deal_date - c.deal_date BETWEEN 1 AND 730
        AND 4 * greatest(s.area_sqm, c.area_sqm) <= 5 * least(s.area_sqm, c.area_sqm)
    QUALIFY place <= 5
)
SELECT neighborhood, key_hash, price,
    coalesce(list(other ORDER BY place) FILTER (other IS NOT NULL), []) AS comparable_keys,
    area_sqm * median(unit_price) AS estimate
FROM chosen
GROUP BY neighborhood, key_hash, price, area_sqm

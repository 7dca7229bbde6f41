-- uses: city_deals
WITH centred AS (
    SELECT *, count(*) OVER same AS peers, median(unit_price) OVER same AS peer_median
    FROM city_deals
    WHERE deal_date IS NOT NULL AND unit_price IS NOT NULL
    WINDOW same AS (PARTITION BY neighborhood, property_type, deal_year)
)
SELECT neighborhood, key_hash, unit_price, peers, peer_median,
    median(abs(unit_price - peer_median))
        OVER (PARTITION BY neighborhood, property_type, deal_year) AS spread,
    if(unit_price < peer_median, 'low', 'high') AS side
FROM centred
QUALIFY peers >= 8 AND spread > 0 AND abs(unit_price - peer_median) > 6 * spread

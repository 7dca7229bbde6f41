-- uses: city_deals
SELECT CASE grouping(city, neighborhood) WHEN 0 THEN 'neighborhood' WHEN 1 THEN 'city' ELSE 'all'
    END AS level,
    city, neighborhood, deal_year, count(*) AS deals, sum(price)::BIGINT AS turnover,
    median(price) AS median_price, median(unit_price) AS median_unit_price
FROM city_deals
WHERE deal_date IS NOT NULL AND price IS NOT NULL
GROUP BY deal_year, ROLLUP (city, neighborhood)

-- The typed deals with their city, year and price per square metre.
-- uses: typed_deals
SELECT t.*, coalesce(city, 'unknown') AS city, year(deal_date)::INTEGER AS deal_year,
    price / area_sqm AS unit_price
FROM typed_deals t LEFT JOIN neighborhoods USING (neighborhood)

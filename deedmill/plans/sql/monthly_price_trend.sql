-- uses: city_deals
WITH deals AS (
    SELECT city, date_trunc('month', deal_date) AS month, unit_price
    FROM city_deals
    WHERE deal_date IS NOT NULL AND unit_price IS NOT NULL
), months AS (
    SELECT city, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM deals
    GROUP BY city
)
SELECT m.city, m.month::DATE AS month_start, count(*) FILTER (d.month = m.month) AS deals,
    count(unit_price) AS deals_12m, median(unit_price) AS median_12m,
    median_12m / lag(median_12m, 12) OVER (PARTITION BY m.city ORDER BY m.month) AS year_ratio
FROM months m
LEFT JOIN deals d ON d.city = m.city AND d.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
GROUP BY m.city, m.month

-- uses: city_deals
WITH streets AS (
    SELECT *, regexp_replace(address, '(?s)[,\n(].*', '') AS head,
        trim(regexp_replace(head, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g')) AS spaced,
        regexp_replace(spaced, ' \d+[א-ת]?$', '') AS street
    FROM city_deals
    WHERE deal_date IS NOT NULL AND unit_price IS NOT NULL
)
SELECT city, deal_year,
    (row_number() OVER (
        PARTITION BY city, deal_year ORDER BY round(median(unit_price)) DESC, street
    ))::INTEGER AS place,
    street, count(*) AS deals, median(unit_price) AS median_unit_price
FROM streets
WHERE street <> ''
GROUP BY city, deal_year, street
HAVING count(*) >= 3
QUALIFY place <= 10

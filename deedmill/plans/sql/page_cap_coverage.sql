-- uses: city_deals
WITH in_neighborhood AS (
    SELECT *, row_number() OVER (
        PARTITION BY neighborhood ORDER BY deal_date DESC NULLS LAST, key_hash
    ) AS place
    FROM city_deals
), in_city AS (
    SELECT city, max(deal_date) AS latest, min(place) AS best_place,
        count(*) FILTER (place = 1001) AS overflows,
        row_number() OVER (PARTITION BY city ORDER BY latest DESC NULLS LAST, key_hash)
            AS city_place
    FROM in_neighborhood
    GROUP BY city, key_hash
)
SELECT city, count(*) AS deals, count(*) FILTER (city_place <= 1000) AS city_search_deals,
    min(latest) FILTER (city_place <= 1000) AS city_search_oldest,
    count(*) FILTER (best_place <= 1000) AS split_search_deals,
    sum(overflows)::BIGINT AS capped_neighborhoods
FROM in_city
GROUP BY city

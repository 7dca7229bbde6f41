-- uses: typed_deals
WITH sales AS (
    SELECT block, lot, unit, deal_date, max(price) AS price
    FROM typed_deals
    WHERE block IS NOT NULL AND deal_date IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
)
SELECT s.block, s.lot, s.unit, b.deal_date AS bought_on, s.deal_date AS sold_on,
    b.price AS bought_for, s.price AS sold_for, (sold_on - bought_on)::INTEGER AS days_held,
    sold_for / bought_for AS price_ratio,
    ln(price_ratio) * 365.25 / days_held AS yearly_log_return
FROM sales s ASOF JOIN sales b
    ON s.block = b.block AND s.lot = b.lot AND s.unit = b.unit AND s.deal_date > b.deal_date

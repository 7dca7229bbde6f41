-- uses: typed_deals
SELECT neighborhood, a.key_hash AS key_a, b.key_hash AS key_b, deal_date,
    abs(a.price - b.price) AS price_gap, a.address IS NOT DISTINCT FROM b.address AS same_address
FROM typed_deals a JOIN typed_deals b USING (neighborhood, block, lot, unit, deal_date)
WHERE a.key_hash < b.key_hash AND 100 * abs(a.price - b.price) <= least(a.price, b.price)

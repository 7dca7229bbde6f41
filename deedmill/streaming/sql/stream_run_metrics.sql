SELECT neighborhood, count(*) AS received,
    count(DISTINCT concat(address, '-', deal_date, '-', price, '-', parcel)) AS added,
    received - added AS duplicates,
    min(captured_at) AS first_captured_at, max(captured_at) AS last_captured_at
FROM deal_records
GROUP BY neighborhood

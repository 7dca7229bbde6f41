-- uses: keyed_records, typed_deals
WITH sightings AS (
    SELECT neighborhood, key_hash, run_id, page_num, row_idx, tx_idx, t.deal_date, t.block,
        [coalesce(r.parcel, ''), coalesce(r.address, '')] AS property,
        tx_idx > 0 OR coalesce(r.year_built, r.price_per_sqm, r.building_floors) IS NOT NULL AS detailed,
        max(run_id) OVER (PARTITION BY neighborhood) AS latest_run_id
    FROM keyed_records r JOIN typed_deals t USING (neighborhood, key_hash)
), shown AS (
    SELECT neighborhood, page_num, row_idx, min(property) AS property, bool_or(detailed) AS detailed,
        min(deal_date) FILTER (tx_idx = 0) AS deal_date
    FROM sightings WHERE run_id = latest_run_id GROUP BY ALL
), marked AS (
    SELECT *, NOT EXISTS (
        FROM shown p
        WHERE p.neighborhood = s.neighborhood AND (
            p.page_num = s.page_num AND p.row_idx = s.row_idx - 1
            OR p.page_num = s.page_num - 1 AND p.row_idx >= 10 AND s.row_idx = 1)
    ) AS is_break
    FROM shown s
), stretches AS (
    SELECT neighborhood, bool_or(page_num = 1 AND row_idx = 1) AS is_top,
        list(deal_date ORDER BY page_num, row_idx) FILTER (deal_date IS NOT NULL) AS dates
    FROM (
        SELECT *, count_if(is_break) OVER (PARTITION BY neighborhood ORDER BY page_num, row_idx) AS n
        FROM marked
    )
    GROUP BY neighborhood, n
), missing AS (
    SELECT *, min(run_id) OVER deal AS first_run_id
    FROM sightings
    WINDOW deal AS (PARTITION BY neighborhood, key_hash)
    QUALIFY row_number() OVER (deal ORDER BY run_id DESC, tx_idx, page_num, row_idx) = 1
        AND run_id < latest_run_id
), properties AS (
    SELECT neighborhood, property, bool_and(detailed) AS detailed FROM shown GROUP BY ALL
)
SELECT neighborhood, key_hash, deal_date, first_run_id, run_id AS last_run_id,
    latest_run_id AS missing_in_run_id
FROM missing m LEFT JOIN properties p USING (neighborhood, property)
WHERE CASE WHEN tx_idx > 0 THEN p.detailed AND block IS NOT NULL
    ELSE p.detailed IS NOT FALSE AND EXISTS (
        FROM stretches s
        WHERE s.neighborhood = m.neighborhood AND m.deal_date > dates[-1]
            AND (is_top OR m.deal_date < dates[1]))
END

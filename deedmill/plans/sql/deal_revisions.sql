-- uses: keyed_records
WITH sightings AS (
    SELECT neighborhood, key_hash, run_id,
        list_transform([area_sqm, property_type, rooms, floor], lambda v: coalesce(v, '')) AS shown
    FROM keyed_records
    WHERE tx_idx = 0
    QUALIFY row_number() OVER (
        PARTITION BY neighborhood, key_hash, run_id ORDER BY page_num, row_idx
    ) = 1
), changes AS (
    SELECT *, shown IS DISTINCT FROM
        lag(shown) OVER (PARTITION BY neighborhood, key_hash ORDER BY run_id) AS is_change
    FROM sightings
), versions AS (
    SELECT *,
        count(*) FILTER (is_change) OVER (PARTITION BY neighborhood, key_hash ORDER BY run_id) AS v
    FROM changes
)
SELECT neighborhood, key_hash, v::INTEGER AS version, shown[1] AS area_sqm,
    shown[2] AS property_type, shown[3] AS rooms, shown[4] AS floor, min(run_id) AS from_run_id,
    lead(min(run_id)) OVER (PARTITION BY neighborhood, key_hash ORDER BY v) AS to_run_id,
    count(*) AS sightings
FROM versions
GROUP BY neighborhood, key_hash, v, shown

-- uses: keyed_records
WITH visits AS (
    SELECT run_id, neighborhood, list(DISTINCT key_hash) AS keys FROM keyed_records GROUP BY ALL
), compared AS (
    SELECT *, lag(run_id) OVER in_order AS previous_run_id, lag(keys) OVER in_order AS previous,
        flatten(list(keys) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
            AS known
    FROM visits
    WINDOW in_order AS (PARTITION BY neighborhood ORDER BY run_id)
)
SELECT run_id, neighborhood, previous_run_id,
    len(list_intersect(keys, previous)) AS stayed,
    len(previous) - stayed AS vanished,
    len(keys) - len(list_intersect(keys, known)) AS first_seen,
    len(list_intersect(keys, known)) - stayed AS came_back
FROM compared
WHERE previous_run_id IS NOT NULL

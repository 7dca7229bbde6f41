-- uses: stripped_rows
WITH shown AS (
    SELECT run_id, neighborhood, page_num, row_idx, [main[2], main[4], main[5], main[6]] AS deal
    FROM stripped_rows
    WHERE row_idx >= 1
), stalled AS (
    SELECT a.run_id, a.neighborhood, a.page_num, count(b.deal) AS repeated,
        a.page_num - row_number() OVER (PARTITION BY a.run_id, a.neighborhood ORDER BY a.page_num)
            AS streak
    FROM shown a LEFT JOIN shown b
        ON a.run_id = b.run_id AND a.neighborhood = b.neighborhood AND a.row_idx = b.row_idx
        AND a.page_num = b.page_num::BIGINT + 1 AND a.deal = b.deal AND b.deal <> ['', '', '', '']
    GROUP BY 1, 2, 3
    HAVING 2 * count(b.deal) > count(*)
)
SELECT run_id, neighborhood, min(page_num) AS first_page, max(page_num) AS last_page,
    sum(repeated)::BIGINT AS repeated_rows
FROM stalled
GROUP BY run_id, neighborhood, streak

-- Each distinct listing row with its outcome, and its cells stripped and padded.
SELECT DISTINCT run_id, neighborhood, page_num, row_idx,
    CASE
        WHEN page_num NOT BETWEEN 1 AND 100 THEN 'out_of_range'
        WHEN row_idx < 1 THEN 'header'
        WHEN error IS NOT NULL THEN 'error'
        WHEN has_arrow IS NOT TRUE THEN 'no_arrow'
        WHEN detail_cells IS NULL THEN 'no_detail'
        ELSE 'complete'
    END AS outcome,
    stripped[:9] AS main,
    stripped[10:] AS detail
FROM (
    SELECT *, list_transform(
        list_resize(coalesce(cells, []), 9) || coalesce(detail_cells, []) || list_resize([''], 11),
        lambda text: regexp_replace(
            coalesce(text, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
        )
    ) AS stripped
    FROM listing_rows
)

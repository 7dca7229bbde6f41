SELECT * EXCLUDE (captured_at)
FROM deal_records
QUALIFY row_number() OVER (
    PARTITION BY neighborhood, address, deal_date, price, parcel
    ORDER BY run_id, page_num, row_idx, tx_idx
) = 1

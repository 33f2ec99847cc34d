WITH sums AS (
    SELECT
        book_id, wo_srl,
        coalesce(sum(carats.number), 0) AS carats, coalesce(sum(stones.number), 0) AS stones
    FROM body_rows
    LEFT JOIN cell_numbers carats ON carats.cell = qty_1
    LEFT JOIN cell_numbers stones ON stones.cell = pds_cw_qty
    WHERE item_id_stone = 'DRD-IGI'
    GROUP BY ALL
),
-- A tie above an even fourth decimal is cut off; everything else is rounded as usual.
totals AS (
    SELECT
        book_id, wo_srl,
        round(carats - if(abs(carats) % 0.0002 = 0.00005, carats % 0.0001, 0), 4) AS dia_wt,
        round(stones - if(abs(stones) % 0.0002 = 0.00005, stones % 0.0001, 0), 4) AS dia_pcs
    FROM sums
),
first_rows AS (
    SELECT
        book_id, row_no, received_at, work_order_id, wo_srl, trans_date, item_id, ext_item_id,
        article_code, sub_product_code, qty, net_qty, pure_qty, target_date,
        if(100 * count(indent_name) OVER book > count(*) OVER book, indent_name, NULL)
            AS indent_name,
        if(100 * count(special_remarks) OVER book > count(*) OVER book, special_remarks, NULL)
            AS special_remarks,
        if(100 * count(min_wt) OVER book > count(*) OVER book, min_wt, NULL) AS min_wt,
        if(100 * count(max_wt) OVER book > count(*) OVER book, max_wt, NULL) AS max_wt,
        if(100 * count(sku_number) OVER book > count(*) OVER book, sku_number, NULL) AS sku_number
    FROM body_rows
    WINDOW book AS (PARTITION BY book_id)
    QUALIFY row_no = min(row_no) OVER (PARTITION BY book_id, wo_srl)
)
SELECT
    first_rows.*,
    coalesce(dia_wt, 0)::DECIMAL(18, 4) AS dia_wt,
    coalesce(dia_pcs, 0)::DECIMAL(18, 4) AS dia_pcs
FROM first_rows LEFT JOIN totals USING (book_id, wo_srl)
WHERE item_id IS NOT NULL

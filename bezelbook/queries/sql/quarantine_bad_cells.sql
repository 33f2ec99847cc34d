WITH cells AS (
    SELECT book_id, row_no, is_diamond, column_name, cell_value
    FROM (SELECT *, item_id_stone = 'DRD-IGI' AS is_diamond FROM body_rows)
    UNPIVOT INCLUDE NULLS (cell_value FOR column_name IN (
        qty, net_qty, pure_qty, qty_1, pds_cw_qty, min_wt, max_wt, trans_date, target_date,
        item_id_stone
    ))
)
SELECT book_id, row_no, column_name, cell_value, CASE
    WHEN cell_value IS NULL
        THEN if(is_diamond AND column_name IN ('qty_1', 'pds_cw_qty'), 'missing', NULL)
    WHEN column_name = 'item_id_stone'
        THEN if(NOT is_diamond AND upper(trim(cell_value, ' ')) = 'DRD-IGI', 'misspelled', NULL)
    WHEN column_name IN ('trans_date', 'target_date') THEN if(day IS NULL, 'not_a_date', NULL)
    WHEN number IS NULL THEN 'not_a_number'
    WHEN number < 0 THEN 'negative'
    WHEN column_name IN ('qty', 'pds_cw_qty') AND number % 1 <> 0 THEN 'fractional'
END AS problem
FROM cells
LEFT JOIN cell_numbers ON cell_numbers.cell = cell_value
LEFT JOIN cell_dates ON cell_dates.cell = cell_value
WHERE problem IS NOT NULL

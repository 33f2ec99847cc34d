SELECT book_id, row_no, part_no, merged_set, item_id, style_code, filled, dia_wt, dia_pcs
FROM order_units

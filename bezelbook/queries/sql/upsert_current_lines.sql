SELECT
    file_name, book_id, row_no, versions, work_order_id, wo_srl, item_id, ext_item_id, target_date,
    dia_wt, dia_pcs
FROM current_lines

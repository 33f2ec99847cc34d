SELECT book_id, row_no, wo_srl, item_id, ext_item_id, dia_wt, dia_pcs FROM clean_order_books

SELECT
    book_id, row_no, part_no, style_code, dia_wt, dia_pcs, master_wt, master_pcs, category,
    wrong_style_code, error
FROM checked_units

SELECT
    book_id, row_no, work_order_id, item_id,
    number AS ordered_pieces, (number - 1)::DECIMAL(18, 6) AS missing_pieces
FROM current_lines JOIN cell_numbers ON cell = qty
WHERE number > 1

SELECT
    book_id, row_no, wo_srl, item_id, ext_item_id,
    CASE
        WHEN from_end <= 4 THEN 'footer'
        WHEN EXISTS (
            SELECT 1 FROM clean_order_books l
            WHERE l.book_id = r.book_id AND l.wo_srl IS NOT DISTINCT FROM r.wo_srl
        ) THEN 'serial_taken'
        ELSE 'no_item_in_first_row'
    END AS reason
FROM distinct_rows r
WHERE length(item_id) >= 18 AND NOT EXISTS (
    SELECT 1 FROM clean_order_books l
    WHERE l.book_id = r.book_id AND l.wo_srl IS NOT DISTINCT FROM r.wo_srl AND l.item_id = r.item_id
)
QUALIFY row_no = min(row_no) OVER (PARTITION BY book_id, wo_srl, item_id)

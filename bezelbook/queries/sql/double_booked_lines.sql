SELECT
    work_order_id, wo_srl, item_id,
    count(DISTINCT book_id) AS books,
    first(book_id ORDER BY uploaded_at, book_id) AS first_book_id,
    last(book_id ORDER BY uploaded_at, book_id) AS last_book_id,
    list_sum(list(dia_wt ORDER BY uploaded_at, book_id)[:-2])::DECIMAL(28, 4) AS surplus_dia_wt
FROM current_lines
WHERE work_order_id IS NOT NULL AND wo_srl IS NOT NULL
GROUP BY ALL
HAVING books > 1

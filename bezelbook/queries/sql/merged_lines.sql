-- The first row of each serial above its book's footer, if it has an item.
SELECT *
FROM (
    SELECT * FROM union_order_books
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY row_no DESC) > 4
)
QUALIFY row_no = min(row_no) OVER (PARTITION BY book_id, wo_srl) AND item_id IS NOT NULL

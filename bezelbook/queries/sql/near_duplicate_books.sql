WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY book_id) AS size
    FROM (SELECT DISTINCT book_id, item_id FROM clean_order_books)
    QUALIFY size >= 5
)
SELECT
    a.book_id AS book_a,
    b.book_id AS book_b,
    count(*) AS shared_items,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM items a JOIN items b ON a.item_id = b.item_id AND a.book_id < b.book_id
GROUP BY book_a, book_b, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))

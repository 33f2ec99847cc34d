-- Each delivered row once, with its place from the end of its book.
SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY row_no DESC) AS from_end
FROM (SELECT DISTINCT * FROM order_rows)

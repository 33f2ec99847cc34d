SELECT * FROM union_order_books

SELECT * FROM clean_order_books

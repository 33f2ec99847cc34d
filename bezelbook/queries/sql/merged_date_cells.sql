SELECT DISTINCT target_date AS cell FROM union_order_books

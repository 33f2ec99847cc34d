SELECT book_id, row_no, target_date, expected_delivery_date, production_delivery_date
FROM decoded_rows

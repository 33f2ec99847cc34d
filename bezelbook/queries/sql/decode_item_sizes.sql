SELECT book_id, row_no, item_id, article_code, item_size FROM decoded_rows

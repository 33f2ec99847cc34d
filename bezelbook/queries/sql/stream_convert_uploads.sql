SELECT file_name, sheet_no, book_id, sheet_name, count(*) AS row_count, count(error) AS error_rows
FROM convert_books_local JOIN book_versions USING (book_id)
WHERE is_current
GROUP BY ALL

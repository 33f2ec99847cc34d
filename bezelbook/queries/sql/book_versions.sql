-- The uploads whose books have rows, each with its place among those of its file name.
SELECT
    book_id, file_name, uploaded_at,
    count(*) OVER (PARTITION BY file_name) AS versions,
    lag(book_id) OVER by_time AS previous_book_id,
    lead(book_id) OVER by_time IS NULL AS is_current
FROM uploads
WHERE book_id IN (SELECT book_id FROM order_rows)
WINDOW by_time AS (PARTITION BY file_name ORDER BY uploaded_at, book_id)

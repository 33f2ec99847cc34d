-- The decoded lines of the newest book of each file name.
SELECT decoded_rows.*, file_name, uploaded_at, versions, ordered.day AS order_day
FROM decoded_rows
JOIN book_versions USING (book_id)
LEFT JOIN cell_dates ordered ON ordered.cell = trans_date
WHERE is_current

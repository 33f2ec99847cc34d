SELECT
    book_id, column_name,
    count(*) AS total_rows,
    count(cell) AS filled_rows,
    CASE
        WHEN filled_rows = 0 THEN 'empty'
        WHEN 100 * filled_rows <= total_rows THEN 'sparse'
        ELSE 'kept'
    END AS verdict
FROM body_rows
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (book_id, row_no, received_at))))
GROUP BY book_id, column_name

WITH books AS (
    SELECT book_id, list(cells ORDER BY row_no) AS content
    FROM (
        SELECT
            book_id, row_no,
            [*COLUMNS(* EXCLUDE (book_id, row_no, received_at, from_end))] AS cells
        FROM distinct_rows
    )
    GROUP BY book_id
)
SELECT
    unnest(list(book_id)) AS book_id,
    min(book_id) AS original_book_id,
    count(*) AS group_size,
    len(content) AS row_count
FROM books
GROUP BY content
HAVING group_size > 1

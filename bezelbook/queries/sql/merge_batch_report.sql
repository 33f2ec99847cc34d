WITH files AS (
    SELECT
        book_id, batch_id, file_name,
        (SELECT count(*) FROM union_order_books r WHERE r.book_id = u.book_id) AS rows_read,
        (SELECT count(*) FROM merge_order_batches r WHERE r.book_id = u.book_id) AS rows_exported
    FROM uploads u
    WHERE form = 'cells'
),
batches AS (
    SELECT batch_id, list(sheet_name ORDER BY sheet_name) FILTER (NOT kept) AS removed
    FROM plan_merged_sheets
    GROUP BY ALL
)
SELECT
    book_id, files.batch_id, file_name,
    CASE
        WHEN book_id NOT IN (SELECT book_id FROM sheet_rows) THEN 'missing'
        WHEN rows_read = 0 THEN 'empty'
        WHEN batches.batch_id IS NULL THEN 'failed'
        ELSE 'success'
    END AS status,
    rows_read, rows_exported,
    count(*) OVER batch AS batch_files,
    sum(rows_read) OVER batch::BIGINT AS batch_rows,
    coalesce(removed, []) AS removed_sheets
FROM files LEFT JOIN batches ON batches.batch_id = files.batch_id
WINDOW batch AS (PARTITION BY files.batch_id)

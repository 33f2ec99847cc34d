WITH new AS (
    SELECT * FROM clean_order_books JOIN book_versions USING (book_id)
    WHERE previous_book_id IS NOT NULL
),
old AS (
    SELECT l.* REPLACE (v.book_id AS book_id), previous_book_id
    FROM clean_order_books l JOIN book_versions v ON v.previous_book_id = l.book_id
)
SELECT
    coalesce(new.book_id, old.book_id) AS book_id,
    if(old.row_no IS NULL, 'added', if(new.row_no IS NULL, 'removed', 'changed'))
        AS change,
    coalesce(new.row_no, old.row_no) AS row_no,
    coalesce(new.wo_srl, old.wo_srl) AS wo_srl,
    coalesce(new.previous_book_id, old.previous_book_id) AS previous_book_id,
    list_filter([
        if(new.item_id IS DISTINCT FROM old.item_id, 'item_id', NULL),
        if(new.ext_item_id IS DISTINCT FROM old.ext_item_id, 'ext_item_id', NULL),
        if(new.qty IS DISTINCT FROM old.qty, 'qty', NULL),
        if(new.target_date IS DISTINCT FROM old.target_date, 'target_date', NULL),
        if(new.dia_wt IS DISTINCT FROM old.dia_wt, 'dia_wt', NULL),
        if(new.dia_pcs IS DISTINCT FROM old.dia_pcs, 'dia_pcs', NULL)
    ], lambda name: name IS NOT NULL AND change = 'changed') AS changed_columns,
    (coalesce(new.dia_wt, 0) - coalesce(old.dia_wt, 0))::DECIMAL(28, 4) AS dia_wt_change
FROM new FULL JOIN old ON new.book_id = old.book_id AND new.wo_srl IS NOT DISTINCT FROM old.wo_srl
WHERE change <> 'changed' OR changed_columns <> []

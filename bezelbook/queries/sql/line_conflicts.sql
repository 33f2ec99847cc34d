WITH cells AS (
    SELECT
        book_id, wo_srl, column_name, row_no, cell,
        first(cell) OVER (PARTITION BY book_id, wo_srl, column_name ORDER BY row_no) AS kept_value
    FROM body_rows
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (work_order_id, item_id, ext_item_id, article_code, target_date)
    )
    WHERE wo_srl IS NOT NULL
)
SELECT
    book_id, wo_srl, column_name,
    count(DISTINCT cell) AS distinct_values,
    kept_value,
    min(row_no) FILTER (cell IS DISTINCT FROM kept_value) AS conflict_row_no,
    arg_min(cell, row_no) FILTER (cell IS DISTINCT FROM kept_value) AS conflict_value
FROM cells
WHERE cell IS NOT NULL
GROUP BY book_id, wo_srl, column_name, kept_value
HAVING distinct_values > 1

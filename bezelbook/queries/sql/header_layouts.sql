WITH books AS (
    SELECT
        book_id,
        coalesce(list(column_name ORDER BY col_no) FILTER (column_name <> ''), []) AS names
    FROM select_order_sheets LEFT JOIN normalize_headers USING (book_id, sheet_seq)
    GROUP BY ALL
)
SELECT
    coalesce(array_to_string(names, chr(10)), '') AS layout,
    count(*) AS books,
    min(book_id) AS first_book_id,
    len(names)::INTEGER AS column_count,
    list_filter([
        'WO Srl', 'Item Id', 'Ext Item Id', 'Article code', 'Sub Product Code', 'Item Id Stone',
        'Qty.1', 'Pds CW Qty', 'Target Date'
    ], lambda name: NOT list_contains(names, name)) AS missing
FROM books
GROUP BY names

WITH qualifying AS (
    SELECT book_id, min(sheet_seq) AS good_seq, arg_min(header_row, sheet_seq) AS good_header
    FROM sheet_rows
    JOIN detect_header_rows USING (book_id, sheet_seq)
    JOIN normalize_headers USING (book_id, sheet_seq)
    WHERE row_no > header_row AND cells[col_no] IS NOT NULL AND column_name IN (
        'Article code', 'Code', 'Ext Item Id', 'Item Id', 'KT', 'QUALITY', 'SKUNo',
        'Sub Product Code', 'Work Order Id'
    )
    GROUP BY book_id
),
chosen AS (
    SELECT
        book_id,
        coalesce(good_seq, min(sheet_seq)) AS sheet_seq,
        coalesce(good_header, 1) AS header_row,
        good_seq IS NULL AS fallback
    FROM sheet_rows LEFT JOIN qualifying USING (book_id)
    GROUP BY book_id, good_seq, good_header
)
SELECT chosen.*, count(*) FILTER (row_no > header_row AND list_count(cells) > 0) AS data_rows
FROM chosen JOIN sheet_rows USING (book_id, sheet_seq)
GROUP BY ALL

WITH scored AS (
    SELECT book_id, sheet_seq, row_no, if(row_no > 25, 0, len(list_filter(
        cells,
        lambda cell: replace(regexp_replace(lower(cell), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '  ', ' ')
        IN (
            'article code', 'code', 'dia wt', 'diamond pieces', 'ext item id', 'item id', 'item_id',
            'itemid', 'kt', 'net qty', 'pure qty', 'qty', 'quality', 'sku', 'skuno',
            'sub product code', 'trans date', 'wo srl', 'work order id'
        )
    )))::INTEGER AS score
    FROM sheet_rows
)
SELECT book_id, sheet_seq, if(score >= 3, row_no, NULL) AS header_row, score
FROM scored
QUALIFY row_number() OVER (PARTITION BY book_id, sheet_seq ORDER BY score DESC, row_no) = 1

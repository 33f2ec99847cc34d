WITH places AS (
    SELECT book_id, sheet_seq, map(list(column_name), list(col_no)) AS place
    FROM (
        SELECT book_id, sheet_seq, column_name, min(col_no) AS col_no
        FROM normalize_headers
        GROUP BY ALL
    )
    GROUP BY ALL
),
data_rows AS (
    SELECT batch_id, file_seq, book_id, row_no, cells, place
    FROM sheet_rows
    JOIN select_order_sheets USING (book_id, sheet_seq)
    JOIN uploads USING (book_id)
    LEFT JOIN places USING (book_id, sheet_seq)
    WHERE row_no > header_row AND list_count(cells) > 0
)
SELECT
    batch_id,
    row_number() OVER (batch ORDER BY file_seq, book_id, row_no) AS batch_row,
    book_id, row_no,
    cells[place['Work Order Id']] AS work_order_id,
    cells[place['WO Srl']] AS wo_srl,
    cells[place[if(count(cells[place['Item Id']]) OVER batch > 0, 'Item Id', 'Ext Item Id')]]
        AS item_id,
    cells[place['Ext Item Id']] AS ext_item_id,
    cells[place['Article code']] AS article_code,
    cells[place['Sub Product Code']] AS sub_product_code,
    cells[place['SKUNo']] AS sku_no,
    cells[place['KT']] AS kt,
    cells[place['Target Date']] AS target_date,
    cells[place['Indent Name']] AS indent_name,
    cells[place['Min Wt']] AS min_wt,
    cells[place['Max Wt']] AS max_wt,
    cells[place['Special Remarks']] AS special_remarks,
    cells[place['SpecialRemarks']] AS alt_remarks,
    coalesce(cells[place[CASE
        WHEN count(cells[place['StoneQuality']]) OVER batch > 0 THEN 'StoneQuality'
        WHEN count(cells[place['QUALITY']]) OVER batch > 0 THEN 'QUALITY'
        ELSE 'Code'
    END]], '') AS stone_quality
FROM data_rows
WINDOW batch AS (PARTITION BY batch_id)

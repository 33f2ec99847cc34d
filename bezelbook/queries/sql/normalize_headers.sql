WITH header_cells AS (
    SELECT book_id, sheet_seq, generate_subscripts(cells, 1) AS col_no, unnest(cells) AS raw_name
    FROM sheet_rows JOIN detect_header_rows USING (book_id, sheet_seq)
    WHERE row_no = coalesce(header_row, 1)
),
named AS (
    SELECT
        *,
        replace(regexp_replace(lower(raw_name), '[\s\pZ]', '', 'g'), '-', '_') AS spelling,
        CASE
            WHEN spelling IN ('articlecode', 'article_code') THEN 'Article code'
            WHEN spelling = 'code' THEN 'Code'
            WHEN spelling IN ('extitemid', 'extitemid.', 'ext_item_id') THEN 'Ext Item Id'
            WHEN spelling IN ('itemid', 'item_id') THEN 'Item Id'
            WHEN spelling IN ('itemidstone', 'item_id_stone') THEN 'Item Id Stone'
            WHEN spelling IN ('karat', 'kt') THEN 'KT'
            WHEN spelling IN ('qty.1', 'qty1', 'qty_1') THEN 'Qty.1'
            WHEN spelling = 'quality' THEN 'QUALITY'
            WHEN spelling IN ('sku', 'sku.number', 'skuno', 'skunumber', 'sku_no') THEN 'SKUNo'
            WHEN spelling IN ('subproductcode', 'sub_product_code') THEN 'Sub Product Code'
            WHEN spelling IN ('wo.serial', 'wosrl', 'wo_srl', 'wo_srno') THEN 'WO Srl'
            WHEN spelling IN ('workorderid', 'work_order_id') THEN 'Work Order Id'
            ELSE trim(regexp_replace(raw_name, '[\s\pZ]+', ' ', 'g'), ' ')
        END AS name
    FROM header_cells
    WHERE raw_name IS NOT NULL
)
SELECT
    book_id, sheet_seq, col_no::INTEGER AS col_no, raw_name,
    concat_ws('.', name, nullif(row_number() OVER same_name - 1, 0)) AS column_name
FROM named
WINDOW same_name AS (PARTITION BY book_id, sheet_seq, lower(name) ORDER BY col_no)

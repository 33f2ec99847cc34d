-- The units that lie on a sheet, as the order-entry system gets them.
SELECT
    book_id, row_no, part_no, merged_set, sheet_no, sheet_name,
    nullif(style_code, '') AS style_code,
    nullif(item_size, '') AS item_size,
    1 AS order_qty,
    1 AS order_item_pcs,
    metal,
    tone,
    nullif(indent_name, '') AS item_po_no,
    nullif(u.special_remarks, '') AS item_ref_no,
    customer_production_instruction,
    'MAINTAIN DIA.WT- 0.03 CTS,DIA TOL (+ - 3%),' AS special_remarks,
    stamp_instruction,
    item_id AS order_group,
    nullif(sku_number, '') AS sku_no,
    nullif(min_wt, '') AS base_metal_min_wt,
    nullif(max_wt, '') AS base_metal_max_wt,
    production_delivery_date,
    expected_delivery_date,
    nullif(article_code, '') AS article_code,
    nullif(sub_product_code, '') AS sub_product_code,
    error
FROM checked_units u JOIN plan_export_sheets USING (book_id, merged_set, metal, quality_group)

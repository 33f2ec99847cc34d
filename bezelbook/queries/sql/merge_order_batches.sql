SELECT
    batch_id, book_id, row_no, sheet_no, sheet_name,
    nullif(ext_item_id, '') AS style_code,
    nullif(item_size, '') AS item_size,
    1 AS order_qty,
    1 AS order_item_pcs,
    nullif(metal, '') AS metal,
    tone,
    nullif(indent_name, '') AS item_po_no,
    item_ref_no,
    certificate AS customer_production_instruction,
    'MAINTAIN DIA.WT- 0.03 CTS,DIA TOL (+ - 3%),' AS special_remarks,
    if(has_articles, purity || ', ' || letter || '-DIA.WT,CS.WT', NULL) AS stamp_instruction,
    nullif(item_id, '') AS order_group,
    nullif(sku_no, '') AS sku_no,
    nullif(min_wt, '') AS base_metal_min_wt,
    nullif(max_wt, '') AS base_metal_max_wt,
    production_delivery_date,
    expected_delivery_date,
    nullif(article_code, '') AS article_code,
    nullif(sub_product_code, '') AS sub_product_code,
    nullif(stone_quality, '') AS stone_quality
FROM merged_rows
JOIN plan_merged_sheets USING (batch_id, metal, quality_group)
JOIN merge_remarks USING (batch_id, book_id, row_no)
WHERE kept

SELECT
    book_id, row_no, part_no, wo_srl, item_id, style_code, metal,
    if(metal IS NULL, 'unmapped_metal', 'set_without_main_metal') AS reason
FROM order_units ANTI JOIN plan_export_sheets USING (book_id, merged_set, metal, quality_group)

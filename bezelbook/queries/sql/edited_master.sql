-- The master after all edits. A style keeps its category, and a new one has none.
SELECT
    0 AS master_pos, style_code, diamond_wt, diamond_pcs, category AS main_group,
    NULL::VARCHAR AS sku_no, NULL::VARCHAR AS party_name, NULL::VARCHAR AS sub_group
FROM apply_style_edits LEFT JOIN master_styles USING (style_code)

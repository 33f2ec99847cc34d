SELECT
    'Example Retail' AS client, 'design_xref' AS side_table,
    row_number() OVER (
        ORDER BY client_design_code NULLS FIRST, house_design_code NULLS FIRST, xref_pos
    ) AS position,
    to_json(x)::VARCHAR AS record
FROM design_xref x
UNION ALL
SELECT 'Sample Gems', 'client_designs', row_number() OVER (ORDER BY dsg_id), to_json(d)::VARCHAR
FROM (SELECT * RENAME (old_sku_no AS sku) FROM client_designs) d
UNION ALL
SELECT
    'Sample Gems', 'stock_buffers', row_number() OVER (ORDER BY bifurcation NULLS FIRST, buffer_id),
    to_json(b)::VARCHAR
FROM stock_buffers b

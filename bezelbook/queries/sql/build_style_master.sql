WITH styles AS (
    SELECT
        is_complete,
        s.style_id,
        coalesce(sku_no, '') AS sku_no,
        coalesce(image_name, '') AS image_name,
        coalesce(image_ext, '') AS image_ext,
        coalesce(grp.group_name, '') AS main_group,
        coalesce(grp.lookup_name, '') AS sub_group,
        coalesce(house.style_code, '') AS style_code,
        style_date,
        coalesce(design.lookup_name, '') AS base_collection_name,
        coalesce(design.lookup_code, '') AS base_collection_code,
        restricted,
        customer_id,
        coalesce(nullif(customer.legal_name, ''), customer.firm_name, '') AS legal_name,
        coalesce(customer.firm_name, '') AS party_name,
        coalesce(customer.party_code, '') AS party_code,
        coalesce(metal.lookup_code, '') AS base_metal,
        coalesce(stone.lookup_code, '') AS base_stone,
        coalesce(size.lookup_code, '') AS item_size,
        coalesce(COLUMNS('_instruction$'), ''),
        coalesce(COLUMNS('^client_diamond_'), 0),
        coalesce(COLUMNS('^color_stone_'), 0),
        coalesce(COLUMNS('^cz_'), 0),
        coalesce(COLUMNS('^diamond_'), 0),
        coalesce(net_wt_base + net_wt_not_base, 0)::DECIMAL(18, 4) AS net_wt,
        coalesce(COLUMNS('^net_wt_|^gross_wt$'), 0),
        coalesce(make.lookup_name, '') AS make_type,
        coalesce(company.firm_name, '') AS manufacturer
    FROM party_styles s
    JOIN style_summaries summary ON summary.style_id = s.style_id
    JOIN house_styles house ON house.style_id = reference_id
    JOIN master_lookups grp ON grp.lookup_id = grp_no AND grp.kind = 'product_group'
    JOIN parties customer ON customer.party_no = customer_id
    LEFT JOIN parties company ON company.party_no = company_id
    LEFT JOIN master_lookups design ON design.lookup_id = base_desg_no AND design.kind = 'design'
    LEFT JOIN master_lookups metal ON metal.lookup_id = base_metal_id AND metal.kind = 'item'
    LEFT JOIN master_lookups stone ON stone.lookup_id = base_stone_id AND stone.kind = 'item'
    LEFT JOIN master_lookups size ON size.lookup_id = item_size_id AND size.kind = 'size'
    LEFT JOIN master_lookups make ON make.lookup_id = make_type_no AND make.kind = 'make_type'
)
SELECT row_number() OVER (ORDER BY legal_name, sub_group, sku_no, style_id) AS master_pos, *
FROM styles
WHERE legal_name ILIKE '%Example Retail%'

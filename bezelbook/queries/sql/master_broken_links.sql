WITH links AS (
    SELECT style_id, unnest([
        {link: 'summary', link_value: style_id, target: 'summaries', drops_style: true},
        ('reference_id', reference_id, 'house styles', true),
        ('grp_no', grp_no, 'list product_group', true),
        ('customer_id', customer_id, 'parties', true),
        ('company_id', company_id, 'parties', false),
        ('item_size_id', item_size_id, 'list size', false),
        ('make_type_no', make_type_no, 'list make_type', false),
        ('base_desg_no', base_desg_no, 'list design', false),
        ('base_metal_id', base_metal_id, 'list item', false),
        ('base_stone_id', base_stone_id, 'list item', false)
    ], recursive := true)
    FROM party_styles LEFT JOIN style_summaries USING (style_id)
),
targets (target, link_value) AS (
    SELECT 'summaries', style_id FROM style_summaries
    UNION ALL SELECT 'house styles', style_id FROM house_styles
    UNION ALL SELECT 'parties', party_no FROM parties
    UNION ALL SELECT 'list ' || kind, lookup_id FROM master_lookups
)
SELECT style_id, link, link_value, drops_style
FROM links ANTI JOIN targets USING (target, link_value)
WHERE drops_style OR link_value IS NOT NULL

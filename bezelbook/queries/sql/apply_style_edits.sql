SELECT
    style_code, master_wt AS diamond_wt, master_pcs AS diamond_pcs, NULL::BIGINT AS last_edit_id,
    'unchanged' AS origin
FROM master_styles ANTI JOIN stream_style_edits USING (style_code)
UNION ALL
SELECT
    style_code, diamond_wt, diamond_pcs, last_edit_id,
    if(style_code IN (SELECT style_code FROM master_styles), 'updated', 'inserted')
FROM stream_style_edits
WHERE NOT deleted

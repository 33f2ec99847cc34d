SELECT
    style_code,
    edit_id AS last_edit_id,
    edited_at AS last_edited_at,
    edit_kind = 'delete' AS deleted,
    if(deleted, NULL, diamond_wt) AS diamond_wt,
    if(deleted, NULL, diamond_pcs) AS diamond_pcs
FROM style_edits
WHERE style_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY style_code ORDER BY edited_at DESC, edit_id DESC) = 1

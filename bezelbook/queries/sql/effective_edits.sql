-- Of a style's edits at one instant, the one with the highest id.
SELECT * FROM style_edits
WHERE style_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY style_code, edited_at ORDER BY edit_id DESC) = 1

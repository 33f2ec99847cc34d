-- One row per piece, with all of its line's columns.
SELECT
    piece_rows.*,
    coalesce(piece, house_design_code) AS style_code,
    piece IS NULL AND house_design_code IS NOT NULL AS filled
FROM (
    SELECT *, unnest(pieces) AS piece, (generate_subscripts(pieces, 1) - 1)::INTEGER AS part_no
    FROM line_pieces
) piece_rows
LEFT JOIN (
    SELECT * FROM xref_in_use
    QUALIFY xref_pos = min(xref_pos) OVER (PARTITION BY client_design_code)
) ON client_design_code = item_id

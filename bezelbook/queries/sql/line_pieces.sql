-- Each line with the styles that are to be made for it.
SELECT
    *,
    if(merged_set = 1, string_split(regexp_replace(ext_item_id, 'DT$', ''), '+'), [ext_item_id])
        AS pieces
FROM stamped_lines

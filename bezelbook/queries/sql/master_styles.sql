-- Each style with the diamond values of its first row and the category of its last.
SELECT
    style_code,
    first(diamond_wt ORDER BY master_pos) AS master_wt,
    first(diamond_pcs ORDER BY master_pos) AS master_pcs,
    last(main_group ORDER BY master_pos) AS category
FROM master_in_use
WHERE style_code IS NOT NULL
GROUP BY style_code

SELECT
    style_code,
    count(*) AS master_rows,
    count(DISTINCT (diamond_wt, diamond_pcs, main_group)) AS variants,
    min(master_pos) AS first_pos,
    max(master_pos) AS last_pos,
    first(diamond_wt ORDER BY master_pos) AS first_wt,
    first(diamond_pcs ORDER BY master_pos) AS first_pcs,
    first(main_group ORDER BY master_pos) AS first_group,
    last(diamond_wt ORDER BY master_pos) AS last_wt,
    last(diamond_pcs ORDER BY master_pos) AS last_pcs,
    last(main_group ORDER BY master_pos) AS last_group
FROM style_master
WHERE style_code IS NOT NULL
GROUP BY style_code
HAVING variants > 1

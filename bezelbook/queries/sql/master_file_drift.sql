WITH db AS (
    SELECT
        style_code,
        first(diamond_wt ORDER BY master_pos) AS db_wt,
        first(diamond_pcs ORDER BY master_pos) AS db_pcs,
        last(main_group ORDER BY master_pos) AS db_group
    FROM build_style_master
    GROUP BY style_code
)
SELECT
    coalesce(file.style_code, db.style_code) AS style_code,
    CASE
        WHEN db.style_code IS NULL THEN 'file_only'
        WHEN file.style_code IS NULL THEN 'database_only'
        WHEN coalesce(master_wt, 0) = db_wt AND coalesce(master_pcs, 0) = db_pcs
            AND coalesce(category, '') = db_group THEN 'same'
        ELSE 'different'
    END AS status,
    master_wt AS file_wt, db_wt, master_pcs AS file_pcs, db_pcs, category AS file_group, db_group
FROM master_styles file FULL JOIN db ON db.style_code = file.style_code
WHERE coalesce(file.style_code, db.style_code) <> ''

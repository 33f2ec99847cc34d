WITH sets AS (
    SELECT
        book_id, row_no,
        count(*) AS components,
        count(*) - count(u.master_wt + u.master_pcs) AS unknown_components,
        dia_wt, dia_pcs,
        if(unknown_components = 0, sum(u.master_wt), NULL)::DECIMAL(28, 4) AS master_wt,
        if(unknown_components = 0, sum(u.master_pcs), NULL)::BIGINT AS master_pcs
    FROM checked_units u
    GROUP BY book_id, row_no, dia_wt, dia_pcs
    HAVING components > 1
)
SELECT *, CASE
    WHEN unknown_components > 0 THEN 'unknown'
    WHEN dia_wt BETWEEN 0.97 * master_wt AND 1.03 * master_wt
        THEN if(dia_pcs = master_pcs, 'ok', 'pieces')
    ELSE if(dia_pcs = master_pcs, 'weight', 'both')
END AS verdict
FROM sets

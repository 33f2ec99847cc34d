WITH questions AS (
    SELECT book_id, row_no, style_code, dia_wt, dia_pcs, unnest([false, true]) AS now, received_at
    FROM order_units
    WHERE merged_set = 0
),
in_force AS (
    SELECT
        q.*, edit_id,
        if(edit_id IS NULL, m.style_code IS NOT NULL, edit_kind <> 'delete') AS known,
        CASE WHEN edit_id IS NULL THEN master_wt WHEN known THEN diamond_wt END AS wt,
        CASE WHEN edit_id IS NULL THEN master_pcs WHEN known THEN diamond_pcs END AS pcs
    FROM questions q
    LEFT JOIN master_styles m ON m.style_code = q.style_code
    LEFT JOIN effective_edits e ON e.style_code = q.style_code AND (now OR edited_at <= received_at)
    QUALIFY row_number() OVER (PARTITION BY book_id, row_no, now ORDER BY edited_at DESC) = 1
),
verdicts AS (
    SELECT *, CASE
        WHEN NOT known THEN 'unknown'
        WHEN dia_wt BETWEEN 0.97 * wt AND 1.03 * wt THEN if(dia_pcs = pcs, 'ok', 'pieces')
        ELSE if(dia_pcs = pcs, 'weight', 'both')
    END AS verdict
    FROM in_force
)
SELECT
    book_id, row_no, past.style_code, past.edit_id, past.wt AS master_wt, past.pcs AS master_pcs,
    past.verdict, present.verdict AS verdict_now
FROM verdicts past JOIN verdicts present USING (book_id, row_no)
WHERE present.now AND NOT past.now

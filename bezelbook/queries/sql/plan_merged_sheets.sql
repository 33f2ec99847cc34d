WITH sheets AS (
    SELECT
        batch_id, metal, quality_group, grade,
        arg_min(karat, batch_row) AS karat, count(*) AS row_count, min(batch_row) AS first_row
    FROM merged_rows
    GROUP BY ALL
),
named AS (
    SELECT
        *,
        left(format('{} {}-15-01-26-{} PCS', grade, karat, row_count), 31) AS sheet_name,
        regexp_replace(sheet_name, '[\s\pZ]', '', 'g') ILIKE '%unknown%' AS is_unknown,
        min(first_row) OVER (PARTITION BY batch_id, metal) AS metal_row
    FROM sheets
),
marked AS (
    SELECT *, NOT is_unknown OR bool_and(is_unknown) OVER (PARTITION BY batch_id) AS kept FROM named
)
SELECT
    batch_id, metal, quality_group, karat, row_count, sheet_name, kept,
    if(kept, count_if(kept) OVER in_order, NULL)::INTEGER AS sheet_no
FROM marked
WINDOW in_order AS (PARTITION BY batch_id ORDER BY metal_row, quality_group)

WITH RECURSIVE items AS (
    SELECT *, count(*) OVER (PARTITION BY style_code) AS style_baskets
    FROM (
        SELECT DISTINCT work_order_id, style_code FROM checked_units
        WHERE wrong_style_code = 0 AND work_order_id IS NOT NULL
    )
    QUALIFY style_baskets >= 3
),
subsets (work_order_id, styles, peak) AS (
    SELECT work_order_id, [style_code], style_baskets FROM items
    UNION ALL
    SELECT work_order_id, styles || [style_code], greatest(peak, style_baskets)
    FROM subsets JOIN items USING (work_order_id)
    WHERE style_code > styles[-1] AND len(styles) < 4
    QUALIFY count(*) OVER (PARTITION BY styles, style_code) >= 3
)
SELECT
    array_to_string(styles, ' | ') AS bundle,
    len(styles)::INTEGER AS bundle_size,
    count(*) AS baskets,
    count(*) / peak AS all_confidence
FROM subsets
WHERE len(styles) > 1
GROUP BY styles, peak

WITH demand AS (
    SELECT style_code, count(DISTINCT work_order_id) AS work_orders
    FROM master_styles LEFT JOIN order_units USING (style_code)
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        row_number() OVER by_demand AS place,
        sum(work_orders) OVER by_demand AS reached,
        sum(work_orders) OVER () AS total
    FROM demand
    WINDOW by_demand AS (ORDER BY work_orders DESC, style_code)
)
SELECT style_code, work_orders, place, reached / nullif(total, 0) AS cumulative_share, CASE
    WHEN 5 * (reached - work_orders) < 4 * total THEN 'A'
    WHEN 20 * (reached - work_orders) < 19 * total THEN 'B'
    ELSE 'C'
END AS abc_class
FROM ranked

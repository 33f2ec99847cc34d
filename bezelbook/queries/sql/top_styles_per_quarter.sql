WITH demand AS (
    SELECT
        concat(year(received), '-Q', quarter(received)) AS quarter,
        coalesce(category, '') AS category,
        style_code,
        count(DISTINCT work_order_id) AS work_orders
    FROM (SELECT *, make_timestamp(epoch_us(received_at)) AS received FROM checked_units)
    WHERE wrong_style_code = 0 AND work_order_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT quarter, category, row_number() OVER by_demand::INTEGER AS place, style_code, work_orders
FROM demand
WINDOW by_demand AS (PARTITION BY quarter, category ORDER BY work_orders DESC, style_code)
QUALIFY place <= 10

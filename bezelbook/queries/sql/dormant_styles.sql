SELECT
    style_code, category,
    count(book_id) AS units,
    make_timestamp(epoch_us(max(received_at)))::DATE AS last_ordered
FROM master_styles LEFT JOIN order_units USING (style_code)
GROUP BY ALL
HAVING coalesce(last_ordered < DATE '2025-07-01', true)

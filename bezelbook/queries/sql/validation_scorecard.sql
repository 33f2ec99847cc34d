WITH placed AS (
    SELECT
        wrong_style_code, error,
        strftime(make_timestamp(epoch_us(received_at)), '%Y-%m') AS received_month,
        coalesce(uploaded_by, '') AS order_desk
    FROM checked_units LEFT JOIN uploads USING (book_id)
)
SELECT
    (grouping(received_month) + grouping(order_desk))::INTEGER AS level,
    coalesce(received_month, '') AS month,
    coalesce(order_desk, '') AS desk,
    count(*) AS units,
    count(*) FILTER (wrong_style_code = 1) AS unknown_styles,
    count(*) FILTER (contains(error, 'Dia Wt')) AS weight_errors,
    count(*) FILTER (contains(error, 'Diamond Pieces')) AS piece_errors,
    count(*) FILTER (contains(error, 'BANGLE')) AS bangle_checks,
    count(error) / count(*) AS error_rate
FROM placed
GROUP BY ROLLUP (received_month, order_desk)
HAVING units > 0

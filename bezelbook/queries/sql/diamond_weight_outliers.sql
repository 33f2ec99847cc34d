WITH weighed AS (
    SELECT book_id, row_no, ext_item_id, dia_wt FROM clean_order_books WHERE dia_wt > 0
),
medians AS (
    SELECT
        ext_item_id,
        list(dia_wt ORDER BY dia_wt)[(count(*) + 1) // 2] AS median_wt,
        count(*) AS style_lines
    FROM weighed
    GROUP BY ALL
)
SELECT *, dia_wt::DOUBLE / median_wt::DOUBLE AS ratio
FROM weighed JOIN medians USING (ext_item_id)
WHERE style_lines >= 10 AND 10 * abs(dia_wt - median_wt) > median_wt

WITH support AS (
    SELECT item_id, ext_item_id AS house_design_code, count(DISTINCT book_id) AS books
    FROM clean_order_books
    WHERE ext_item_id IN (SELECT style_code FROM master_styles)
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY item_id) - 1 AS rival_styles
FROM support ANTI JOIN design_xref ON client_design_code = item_id
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY books DESC, house_design_code) = 1
    AND books >= 2

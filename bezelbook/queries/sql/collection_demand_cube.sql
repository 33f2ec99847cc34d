WITH styles AS (
    SELECT * FROM build_style_master
    WHERE style_code <> ''
    QUALIFY master_pos = min(master_pos) OVER (PARTITION BY style_code)
)
SELECT
    grouping(s.base_collection_name, s.manufacturer, s.make_type)::INTEGER AS totalled,
    coalesce(s.base_collection_name, 'ALL') AS base_collection_name,
    coalesce(s.manufacturer, 'ALL') AS manufacturer,
    coalesce(s.make_type, 'ALL') AS make_type,
    count(*) AS units,
    count(DISTINCT style_code) AS styles,
    sum(s.gross_wt)::DECIMAL(28, 4) AS gross_wt
FROM order_units JOIN book_versions USING (book_id) JOIN styles s USING (style_code)
WHERE is_current
GROUP BY CUBE (s.base_collection_name, s.manufacturer, s.make_type)
HAVING units > 0

WITH codes AS (
    SELECT
        client_design_code,
        count(*) AS entries,
        count(DISTINCT house_design_code) AS targets,
        first(house_design_code ORDER BY xref_pos) AS chosen_code
    FROM design_xref
    WHERE client_design_code IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN chosen_code IS NULL THEN 'no_target'
        WHEN chosen_code NOT IN (SELECT style_code FROM master_styles) THEN 'unknown_target'
        WHEN targets > 1 THEN 'ambiguous'
        ELSE 'ok'
    END AS status,
    (
        SELECT count(*) FROM clean_order_books
        WHERE ext_item_id IS NULL AND item_id = client_design_code
    ) AS dependent_lines
FROM codes

-- The rows of a merge, decoded.
-- Here rows_to_decode is rows_to_merge.
-- Here date_cells is merged_date_cells.
SELECT
    * REPLACE (coalesce(metal, '') AS metal),
    count(article_code) OVER (PARTITION BY batch_id) > 0 AS has_articles
FROM karat_rows
QUALIFY count(item_id) OVER (PARTITION BY batch_id) > 0

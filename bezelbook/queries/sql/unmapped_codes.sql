WITH gaps (field, code, book_id, item_id) AS (
    SELECT 'metal', left(item_id, 1), book_id, item_id FROM decoded_rows WHERE metal IS NULL
    UNION ALL
    SELECT 'quality', quality_group, book_id, item_id FROM decoded_rows WHERE grade = 'UNKNOWN'
    UNION ALL
    SELECT 'size', article_code || ':' || size_code, book_id, item_id FROM decoded_rows
    WHERE listed_size IS NULL
        AND article_code IN ('RNG', 'BNG', 'BAG', 'BRC', 'BAN', 'BLT', 'MSR', 'PDC')
)
SELECT
    field, code,
    count(*) AS lines, count(DISTINCT book_id) AS books, min(item_id) AS example_item_id
FROM gaps
GROUP BY ALL

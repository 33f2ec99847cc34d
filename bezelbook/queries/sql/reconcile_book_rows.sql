WITH fates AS (
    SELECT book_id, item_id, CASE
        WHEN from_end <= 4 THEN 'footer'
        WHEN row_no > min(row_no) OVER (PARTITION BY book_id, wo_srl) THEN 'collapsed'
        WHEN item_id IS NULL THEN 'lost'
        ELSE 'line'
    END AS fate
    FROM distinct_rows
)
SELECT
    book_id,
    delivered_rows,
    delivered_rows - count(*) AS copies,
    count(*) FILTER (fate = 'footer') AS footer_rows,
    count(*) FILTER (fate = 'footer' AND length(item_id) >= 18) AS suspect_footer_rows,
    count(*) FILTER (fate = 'collapsed') AS collapsed_rows,
    count(*) FILTER (fate = 'lost') AS lost_lines,
    count(*) FILTER (fate = 'line') AS lines
FROM fates
JOIN (SELECT book_id, count(*) AS delivered_rows FROM order_rows GROUP BY ALL) USING (book_id)
GROUP BY book_id, delivered_rows

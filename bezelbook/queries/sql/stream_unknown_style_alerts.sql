SELECT
    book_id, ext_item_id,
    min(row_no) AS first_row_no, min(received_at) AS first_received_at, count(*) AS stone_rows
FROM distinct_rows ANTI JOIN style_master ON style_code = ext_item_id
WHERE NOT contains(ext_item_id, '+') AND NOT contains(ext_item_id, '&')
GROUP BY ALL

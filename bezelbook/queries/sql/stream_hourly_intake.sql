SELECT
    received_at - to_microseconds(epoch_us(received_at) % 3600000000) AS hour_start,
    count(*) AS row_count,
    count(DISTINCT book_id) AS books,
    count(*) FILTER (item_id_stone = 'DRD-IGI') AS diamond_rows,
    coalesce(sum(number) FILTER (item_id_stone = 'DRD-IGI'), 0)::DECIMAL(28, 6) AS diamond_carats
FROM distinct_rows LEFT JOIN cell_numbers ON cell = qty_1
GROUP BY ALL

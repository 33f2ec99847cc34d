WITH weeks AS (
    SELECT
        date_trunc('week', delivery_day - 5)::DATE AS week_start,
        item_id_stone, grade,
        count(DISTINCT (book_id, wo_srl)) AS lines,
        coalesce(sum(weight.number), 0)::DECIMAL(28, 6) AS carats,
        coalesce(sum(pieces.number), 0)::DECIMAL(28, 6) AS stones
    FROM current_lines
    JOIN body_rows USING (book_id, wo_srl)
    LEFT JOIN cell_numbers weight ON weight.cell = qty_1
    LEFT JOIN cell_numbers pieces ON pieces.cell = pds_cw_qty
    WHERE delivery_day IS NOT NULL AND item_id_stone IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(carats) OVER (PARTITION BY item_id_stone, grade ORDER BY week_start)::DECIMAL(28, 6)
        AS carats_to_date
FROM weeks

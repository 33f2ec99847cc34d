WITH days AS (
    SELECT
        unnest(generate_series(order_day, delivery_day - 5, INTERVAL 1 DAY))::DATE AS work_day,
        coalesce(article_code, '') AS article, dia_wt, delivery_day - 5 AS due
    FROM current_lines
    WHERE delivery_day - 5 - order_day BETWEEN 0 AND 366
)
SELECT
    work_day, article,
    count(*) AS open_lines,
    sum(dia_wt)::DECIMAL(28, 4) AS open_dia_wt,
    count(*) FILTER (due = work_day) AS due_lines
FROM days
GROUP BY ALL

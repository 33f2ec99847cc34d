WITH months AS (
    SELECT
        date_trunc('month', delivery_day - 5) AS month_start,
        metal,
        count(*) AS lines,
        count(*) - count(pure.number) AS unweighed_lines,
        coalesce(sum(net.number), 0)::DECIMAL(28, 6) AS net_grams,
        coalesce(sum(pure.number), 0)::DECIMAL(28, 6) AS pure_grams
    FROM current_lines
    LEFT JOIN cell_numbers net ON net.cell = net_qty
    LEFT JOIN cell_numbers pure ON pure.cell = pure_qty
    WHERE delivery_day IS NOT NULL AND metal IS NOT NULL
    GROUP BY ALL
)
SELECT
    strftime(this.month_start, '%Y-%m') AS month,
    this.* EXCLUDE (month_start),
    (this.pure_grams - coalesce(prior.pure_grams, 0))::DECIMAL(28, 6) AS pure_change
FROM months this
LEFT JOIN months prior
    ON prior.metal = this.metal AND prior.month_start + INTERVAL 1 MONTH = this.month_start

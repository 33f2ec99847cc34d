WITH leads AS (SELECT *, (delivery_day - order_day)::INTEGER AS days FROM current_lines)
SELECT
    strftime(order_day, '%Y-%m') AS month,
    coalesce(article_code, '') AS article,
    count(*) AS lines,
    avg(days) AS mean_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
    count(*) FILTER (days <= 5) AS rush_lines
FROM leads
WHERE days IS NOT NULL
GROUP BY ALL

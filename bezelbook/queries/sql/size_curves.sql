SELECT
    article_code, metal, item_size,
    count(*) AS lines,
    count(*) / sum(count(*)) OVER (PARTITION BY article_code, metal) AS share,
    count(*) FILTER (tone = 'Y') AS tone_y,
    count(*) FILTER (tone = 'W') AS tone_w,
    count(*) FILTER (tone = 'P') AS tone_p,
    lines - tone_y - tone_w - tone_p AS tone_other
FROM current_lines
WHERE article_code IN ('RNG', 'BNG', 'BAG', 'BRC', 'BAN', 'BLT', 'MSR')
    AND item_size <> '' AND metal IS NOT NULL
GROUP BY article_code, metal, item_size

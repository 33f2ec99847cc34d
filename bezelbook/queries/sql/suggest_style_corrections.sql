-- DuckDB counts edits in bytes, so this holds for codes that differ in ASCII characters.
WITH wrong AS (
    SELECT style_code, count(*) AS units, count(DISTINCT book_id) AS books
    FROM checked_units
    WHERE wrong_style_code = 1 AND style_code IS NOT NULL
    GROUP BY ALL
),
nearest AS (
    SELECT w.style_code, m.style_code AS listed, levenshtein(
        regexp_replace(upper(w.style_code), '[\s\pZ]', '', 'g'),
        regexp_replace(upper(m.style_code), '[\s\pZ]', '', 'g')
    )::INTEGER AS distance
    FROM wrong w JOIN master_styles m ON true
    WHERE distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY w.style_code)
)
SELECT style_code, units, books, min(listed) AS suggestion, distance, count(listed) AS candidates
FROM wrong LEFT JOIN nearest USING (style_code)
GROUP BY ALL

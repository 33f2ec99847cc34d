WITH RECURSIVE pieces AS (
    SELECT book_id, row_no, style_code FROM checked_units
    WHERE merged_set = 1 AND wrong_style_code = 0
),
links AS (
    SELECT DISTINCT a.style_code, b.style_code AS partner
    FROM pieces a JOIN pieces b USING (book_id, row_no)
    WHERE a.style_code <> b.style_code
),
reach (style_code, origin) AS (
    SELECT style_code, style_code FROM links
    UNION
    SELECT partner, origin FROM reach JOIN links USING (style_code) WHERE origin < partner
)
SELECT style_code, family, count(*) OVER (PARTITION BY family) AS family_size, partners
FROM (SELECT style_code, min(origin) AS family FROM reach GROUP BY ALL)
JOIN (SELECT style_code, count(*) AS partners FROM links GROUP BY ALL) USING (style_code)

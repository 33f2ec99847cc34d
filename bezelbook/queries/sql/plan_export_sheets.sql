WITH metals AS (
    SELECT book_id, metal, min(row_no) AS first_row
    FROM order_units
    WHERE merged_set = 0
    GROUP BY ALL
),
sheets AS (
    SELECT book_id, merged_set, metal, quality_group, grade, first_row, count(*) AS row_count
    FROM order_units JOIN metals USING (book_id, metal)
    GROUP BY ALL
)
SELECT
    book_id,
    row_number() OVER (PARTITION BY book_id ORDER BY merged_set, first_row, quality_group)::INTEGER
        AS sheet_no,
    merged_set, metal, quality_group, grade, row_count,
    left(format(
        '{} {}{}-15-01-26-{} PCS', grade, metal, if(merged_set = 1, '_merged', ''), row_count
    ), 31) AS sheet_name
FROM sheets

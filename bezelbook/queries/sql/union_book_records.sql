WITH filled_cells AS (
    SELECT
        batch_id, file_seq, book_id, sheet_seq, row_no,
        generate_subscripts(cells, 1) AS col_no, unnest(cells) AS cell
    FROM sheet_rows
    JOIN select_order_sheets USING (book_id, sheet_seq)
    JOIN uploads USING (book_id)
    WHERE row_no > header_row
),
named AS (
    SELECT
        book_id, sheet_seq, col_no, column_name,
        col_no = min(col_no) OVER (PARTITION BY book_id, sheet_seq, column_name)
            AND NOT regexp_matches(column_name, '\[column \d+\]$') AS stands_alone
    FROM normalize_headers
    WHERE column_name <> ''
)
SELECT
    batch_id, file_seq, book_id, row_no,
    to_json(map_from_entries(list(
        (if(stands_alone, column_name, concat_ws(' ', column_name, '[column ' || col_no || ']')), cell)
        ORDER BY col_no
    )))::VARCHAR AS record
FROM filled_cells LEFT JOIN named USING (book_id, sheet_seq, col_no)
WHERE cell IS NOT NULL
GROUP BY ALL

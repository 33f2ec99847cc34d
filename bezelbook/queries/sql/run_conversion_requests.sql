WITH objects AS (
    SELECT
        book_id, file_name,
        if(json_valid(metadata) AND regexp_matches(metadata, '^\s*\{'), metadata, NULL) AS object
    FROM uploads
    WHERE form = 'rows'
),
members AS (
    SELECT book_id, key, last(if(type = 'VARCHAR', value ->> '$', NULL) ORDER BY id) AS text
    FROM objects, json_each(object)
    GROUP BY ALL
),
requests AS (
    SELECT
        book_id, file_name, object,
        any_value(text) FILTER (key = 'document_id') AS document_id,
        any_value(text) FILTER (key = 'client_name') AS client_name,
        any_value(text) FILTER (key = 'order_book_type') AS given_type
    FROM objects LEFT JOIN members USING (book_id)
    GROUP BY ALL
),
answers AS (
    SELECT *, CASE
        WHEN object IS NULL THEN 'bad_metadata'
        WHEN client_name IS DISTINCT FROM 'Example Retail' THEN 'unknown_client'
        WHEN NOT EXISTS (SELECT 1 FROM build_style_master) THEN 'empty_master'
        WHEN book_id NOT IN (SELECT book_id FROM order_rows) THEN 'read_failed'
    END AS reason
    FROM requests
),
counts AS (
    SELECT book_id, count(DISTINCT sheet_no) AS tabs, count(*) AS exported, count(error) AS errors
    FROM convert_books_full
    GROUP BY ALL
)
SELECT
    book_id, document_id, client_name,
    if(object IS NULL, NULL, coalesce(given_type, 'Regular Order')) AS order_book_type,
    if(reason IS NULL, 'success', 'error') AS status,
    reason,
    if(reason IS NULL, coalesce(tabs, 0), NULL) AS sheets,
    if(reason IS NULL, coalesce(exported, 0), NULL) AS exported_rows,
    if(reason IS NULL, coalesce(errors, 0), NULL) AS error_rows,
    if(reason IS NULL, regexp_replace(file_name, '\.[^.]*$', '') || '_processed.xlsx', NULL)
        AS output_file
FROM answers LEFT JOIN counts USING (book_id)

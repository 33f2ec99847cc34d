-- Here rows_to_decode is distinct_rows.
SELECT
    book_id, row_no, karat_source, karat,
    concat_ws(
        ' ', nullif(karat, ''), nullif(regexp_replace(quality, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')
    ) AS karat_quality
FROM karat_rows

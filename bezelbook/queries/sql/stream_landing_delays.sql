WITH delays AS (
    SELECT book_id, epoch_us(received_at) - epoch_us(uploaded_at) AS micros
    FROM distinct_rows JOIN uploads USING (book_id)
    WHERE micros BETWEEN 0 AND 7 * 86400000000
)
SELECT
    book_id,
    count(micros) AS landed_rows,
    count(*) FILTER (micros // 1000000 > 3600) AS late_rows,
    max(micros // 1000000) AS max_delay,
    CASE WHEN landed_rows = 0 THEN 'missing' WHEN late_rows > 0 THEN 'late' ELSE 'on_time' END
        AS status
FROM uploads LEFT JOIN delays USING (book_id)
WHERE form = 'rows'
GROUP BY book_id

-- The texts that are to be read as dates.
SELECT DISTINCT unnest([trans_date, target_date]) AS cell FROM order_rows

-- Every text in a numeric column that is a number, with its value.
SELECT cell, TRY_CAST(trim(cell, ' ') AS DECIMAL(18, 6)) AS number
FROM (
    SELECT DISTINCT unnest([qty, net_qty, pure_qty, qty_1, pds_cw_qty, min_wt, max_wt]) AS cell
    FROM order_rows
)
WHERE regexp_full_match(trim(cell, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND number IS NOT NULL

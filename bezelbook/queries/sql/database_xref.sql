-- The cross-reference in the database's order.
SELECT * REPLACE (row_number() OVER (ORDER BY house_design_code NULLS FIRST) AS xref_pos)
FROM design_xref

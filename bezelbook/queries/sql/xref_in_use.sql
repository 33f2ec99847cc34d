SELECT * FROM design_xref

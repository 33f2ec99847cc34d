SELECT * FROM design_xref WHERE false

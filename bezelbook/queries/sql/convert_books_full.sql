-- Here master_in_use is build_style_master.
-- Here xref_in_use is database_xref.
SELECT * FROM exported_units

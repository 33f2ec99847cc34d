"""Writers for stored tables, XLSX workbooks and JSON."""

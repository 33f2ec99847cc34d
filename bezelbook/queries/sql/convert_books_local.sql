-- Here line_pieces is unsplit_line_pieces.
SELECT * EXCLUDE (part_no) FROM exported_units

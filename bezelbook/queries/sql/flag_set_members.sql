SELECT book_id, row_no, part_no, style_code, checking_set, make_only FROM checked_units

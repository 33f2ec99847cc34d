SELECT book_id, row_no, merged_set, purity, letter, stamp_instruction FROM stamped_lines

SELECT e.* REPLACE (r.remarks AS special_remarks)
FROM exported_units e JOIN production_remarks r USING (book_id, row_no, part_no)

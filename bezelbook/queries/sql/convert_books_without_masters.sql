-- Here xref_in_use is no_xref.
SELECT converted.* EXCLUDE (error) REPLACE (certificate AS customer_production_instruction)
FROM convert_books_local converted JOIN decoded_rows USING (book_id, row_no)

SELECT
    book_id, row_no, item_id, metal, tone, variant, quality_group, grade,
    certificate AS customer_production_instruction
FROM decoded_rows

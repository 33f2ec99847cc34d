-- Here rows_to_merge is merged_lines.
SELECT * FROM merge_order_batches

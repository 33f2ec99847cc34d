SELECT *, [ext_item_id] AS pieces FROM stamped_lines

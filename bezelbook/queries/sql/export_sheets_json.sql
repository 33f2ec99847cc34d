SELECT
    book_id, sheet_no, sheet_name,
    count(*) AS record_count,
    to_json(list({
        'SrNo': NULL, 'StyleCode': style_code, 'ItemSize': item_size, 'OrderQty': order_qty,
        'OrderItemPcs': order_item_pcs, 'Metal': metal, 'Tone': tone, 'ItemPoNo': item_po_no,
        'ItemRefNo': item_ref_no, 'StockType': NULL, 'MakeType': NULL,
        'CustomerProductionInstruction': customer_production_instruction,
        'SpecialRemarks': special_remarks, 'DesignProductionInstruction': NULL,
        'StampInstruction': stamp_instruction, 'OrderGroup': order_group, 'Certificate': NULL,
        'SKUNo': sku_no, 'Basestoneminwt': NULL, 'Basestonemaxwt': NULL,
        'Basemetalminwt': base_metal_min_wt, 'Basemetalmaxwt': base_metal_max_wt,
        'Productiondeliverydate': production_delivery_date,
        'Expecteddeliverydate': expected_delivery_date, 'SetPrice': NULL, 'StoneQuality': NULL,
        'Article code': article_code, 'Sub Product Code': sub_product_code, 'Error': error
    } ORDER BY row_no))::VARCHAR AS records
FROM convert_books_local
GROUP BY ALL

SELECT
    book_id, row_no, 0 AS part_no,
    'Sample Gems' AS "Customer",
    'Regular Order' AS "OrderType",
    NULL::VARCHAR AS "MakeType",
    strftime(ordered.day, '%d-%m-%Y') AS "OrderDate",
    expected_delivery_date AS "DelDate",
    production_delivery_date AS "MfgDate",
    NULL::VARCHAR AS "DiaReqDate",
    NULL::VARCHAR AS "OrderBy",
    nullif(special_remarks, '') AS "OrderRemarks",
    NULL::VARCHAR AS "BatchNo",
    nullif(item_id, '') AS "ProdCode",
    nullif(wo_srl, '') AS "LineId",
    nullif(ext_item_id, '') AS "CatelogNo/Style No",
    NULL::VARCHAR AS "MetalShape",
    nullif(purity, '') AS "Purity",
    tone AS "METALCOLOR",
    1 AS "Qty",
    nullif(item_size, '') AS "ItemSize",
    stamp_instruction AS "Stamping",
    NULL::VARCHAR AS "CertName",
    'MAINTAIN DIA.WT- 0.03 CTS,DIA TOL (+ - 3%),' AS "Remarks",
    metal AS "DMetalGroup",
    NULL::VARCHAR AS "DMetalShape",
    NULL::VARCHAR AS "PLATING",
    nullif(min_wt, '') AS "MinWt",
    nullif(max_wt, '') AS "MaxWt",
    NULL::VARCHAR AS "DesignProductionInstruction",
    certificate AS "CustomerProductionInstruction",
    nullif(indent_name, '') AS "OrderNumber",
    nullif(sku_number, '') AS "ReqNo",
    NULL::VARCHAR AS "VendorSite",
    NULL::VARCHAR AS "SampleGemsCollection",
    nullif(work_order_id, '') AS "SampleGemsJobworkNo",
    NULL::VARCHAR AS "SampleGemsDVRNO",
    NULL::VARCHAR AS "SampleGemsOfflineNo",
    NULL::VARCHAR AS "SampleGemsTOCOrderType"
FROM stamped_lines LEFT JOIN cell_dates ordered ON ordered.cell = trans_date

"""Schemas and column definitions for the library's input tables."""

# The cell columns of an order book, mapped to their standard headers, in sheet order.
ORDER_HEADERS = {
    "work_order_id": "Work Order Id",
    "wo_srl": "WO Srl",
    "trans_date": "Trans Date",
    "item_id": "Item Id",
    "ext_item_id": "Ext Item Id",
    "article_code": "Article code",
    "sub_product_code": "Sub Product Code",
    "qty": "Qty",
    "net_qty": "Net Qty",
    "pure_qty": "Pure Qty",
    "item_id_stone": "Item Id Stone",
    "qty_1": "Qty.1",
    "pds_cw_qty": "Pds CW Qty",
    "target_date": "Target Date",
    "indent_name": "Indent Name",
    "special_remarks": "Special Remarks",
    "min_wt": "Min Wt",
    "max_wt": "Max Wt",
    "sku_number": "SKU Number",
    "kt": "KT",
    "quality": "QUALITY",
}

# Columns required to convert an order book.
REQUIRED_ORDER_CELLS = (
    "wo_srl",
    "item_id",
    "ext_item_id",
    "article_code",
    "sub_product_code",
    "item_id_stone",
    "qty_1",
    "pds_cw_qty",
)

# Optional pass-through order-entry columns: no rule populates them, but a book may provide them.
OWN_ENTRY_HEADERS = {
    "sr_no": "SrNo",
    "order_qty": "OrderQty",
    "order_item_pcs": "OrderItemPcs",
    "stock_type": "StockType",
    "make_type": "MakeType",
    "design_production_instruction": "DesignProductionInstruction",
    "certificate": "Certificate",
    "base_stone_min_wt": "Basestoneminwt",
    "base_stone_max_wt": "Basestonemaxwt",
    "set_price": "SetPrice",
    "stone_quality": "StoneQuality",
}

# An exported row defaults to one piece, regardless of 'Qty', unless it provides these counts.
PIECE_COUNTS = ("order_qty", "order_item_pcs")

# The columns that the style master reads from each table of the manufacturer's database.
DATABASE_COLUMNS = {
    "party_styles": (
        "style_id sku_no reference_id grp_no customer_id company_id item_size_id make_type_no "
        "is_complete image_name image_ext style_date restricted stamping_instruction "
        "customer_production_instruction design_production_instruction"
    ).split(),
    "style_summaries": (
        "style_id base_desg_no base_metal_id base_stone_id client_diamond_pcs client_diamond_wt "
        "color_stone_pcs color_stone_wt cz_pcs cz_wt diamond_pcs diamond_wt net_wt_base "
        "net_wt_not_base gross_wt"
    ).split(),
    "house_styles": ["style_id", "style_code"],
    "parties": ["party_no", "legal_name", "firm_name", "party_code"],
    "master_lookups": ["lookup_id", "kind", "lookup_code", "lookup_name", "group_name"],
}

# Explicit schemas for the tables that can be read as streams.
STREAM_SCHEMAS = {
    "order_rows": "book_id bigint, row_no bigint, received_at timestamp, "
    + ", ".join(f"{name} string" for name in ORDER_HEADERS),
    "style_edits": "edit_id bigint, style_code string, edited_at timestamp, edit_kind string, "
    "diamond_wt decimal(18,4), diamond_pcs bigint",
    "uploads": "book_id bigint, batch_id bigint, file_seq int, form string, file_name string, "
    "uploaded_at timestamp, uploaded_by string, metadata string",
    "workbook_files": "book_id bigint, content binary",
}

"""Fixed column layouts for the order-entry system."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bezelbook.functions.text import null_if_empty
from bezelbook.schemas import OWN_ENTRY_HEADERS, PIECE_COUNTS


@dataclass(frozen=True)
class Layout:
    """Ordered mapping of sheet headers to source columns. None marks a blank column."""

    sources: Mapping[str, str | None]

    @property
    def headers(self) -> list[str]:
        return list(self.sources)

    def apply(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select only the `keep` columns and the layout's columns, aliased to their headers.

        Empty strings and missing columns become null, except missing piece counts default to 1.
        """
        dtypes = dict(df.dtypes)

        def resolve_column(source: str | None) -> Column:
            if source in dtypes:
                return (
                    null_if_empty(F.col(source))
                    if dtypes[source] == "string"
                    else F.col(source)
                )
            return F.lit(1) if source in PIECE_COUNTS else F.lit(None).cast("string")

        return df.select(
            *keep,
            *[
                resolve_column(source).alias(header)
                for header, source in self.sources.items()
            ],
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Rename headers back to their source column names and drop the blank columns."""
        blank_headers = [
            header for header, source in self.sources.items() if source is None
        ]
        mapped_df = df.drop(*blank_headers)
        return mapped_df.toDF(
            *[self.sources.get(header, header) for header in mapped_df.columns]
        )


ORDER_ENTRY = Layout(
    {
        "SrNo": "sr_no",
        "StyleCode": "style_code",
        "ItemSize": "item_size",
        "OrderQty": "order_qty",
        "OrderItemPcs": "order_item_pcs",
        "Metal": "metal",
        "Tone": "tone",
        "ItemPoNo": "item_po_no",
        "ItemRefNo": "item_ref_no",
        "StockType": "stock_type",
        "MakeType": "make_type",
        "CustomerProductionInstruction": "customer_production_instruction",
        "SpecialRemarks": "special_remarks",
        "DesignProductionInstruction": "design_production_instruction",
        "StampInstruction": "stamp_instruction",
        "OrderGroup": "order_group",
        "Certificate": "certificate",
        "SKUNo": "sku_no",
        "Basestoneminwt": "base_stone_min_wt",
        "Basestonemaxwt": "base_stone_max_wt",
        "Basemetalminwt": "base_metal_min_wt",
        "Basemetalmaxwt": "base_metal_max_wt",
        "Productiondeliverydate": "production_delivery_date",
        "Expecteddeliverydate": "expected_delivery_date",
        "SetPrice": "set_price",
        "StoneQuality": "stone_quality",
        "Article code": "article_code",
        "Sub Product Code": "sub_product_code",
        "Error": "error",
    }
)

# ORDER_ENTRY columns that are populated whether or not a workbook supplies its own entry columns.
ENTRY_FIELDS = [
    source
    for source in ORDER_ENTRY.sources.values()
    if source in PIECE_COUNTS or source not in OWN_ENTRY_HEADERS
]


def job_work_layout(brand: str) -> Layout:
    """Build the second client's 36-column layout, prefixing the last five headers with `brand`."""
    return Layout(
        {
            "Customer": "customer",
            "OrderType": "order_type",
            "MakeType": None,
            "OrderDate": "order_date",
            "DelDate": "expected_delivery_date",
            "MfgDate": "production_delivery_date",
            "DiaReqDate": None,
            "OrderBy": None,
            "OrderRemarks": "item_ref_no",
            "BatchNo": None,
            "ProdCode": "order_group",
            "LineId": "wo_srl",
            "CatelogNo/Style No": "style_code",
            "MetalShape": None,
            "Purity": "purity",
            "METALCOLOR": "tone",
            "Qty": "order_qty",
            "ItemSize": "item_size",
            "Stamping": "stamp_instruction",
            "CertName": None,
            "Remarks": "special_remarks",
            "DMetalGroup": "metal",
            "DMetalShape": None,
            "PLATING": None,
            "MinWt": "base_metal_min_wt",
            "MaxWt": "base_metal_max_wt",
            "DesignProductionInstruction": None,
            "CustomerProductionInstruction": "customer_production_instruction",
            "OrderNumber": "item_po_no",
            "ReqNo": "sku_no",
            "VendorSite": None,
            f"{brand}Collection": None,
            f"{brand}JobworkNo": "work_order_id",
            f"{brand}DVRNO": None,
            f"{brand}OfflineNo": None,
            f"{brand}TOCOrderType": None,
        }
    )

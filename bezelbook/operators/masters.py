"""Build a client's style master from the manufacturer's database tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bezelbook.functions.numbers import WEIGHT, zero_if_null
from bezelbook.functions.text import contains_ignore_case, null_if_empty
from bezelbook.operators.columns import require_columns
from bezelbook.operators.joins import lookup
from bezelbook.operators.ordering import number_rows
from bezelbook.schemas import DATABASE_COLUMNS

MASTER_ORDER = ["legal_name", "sub_group", "sku_no", "style_id"]
MEASURES = (
    "client_diamond_pcs",
    "client_diamond_wt",
    "color_stone_pcs",
    "color_stone_wt",
    "cz_pcs",
    "cz_wt",
    "diamond_pcs",
    "diamond_wt",
    "net_wt",
    "net_wt_base",
    "net_wt_not_base",
    "gross_wt",
)
MASTER_COLUMNS = (
    "is_complete",
    "style_id",
    "sku_no",
    "image_name",
    "image_ext",
    "main_group",
    "sub_group",
    "style_code",
    "style_date",
    "base_collection_name",
    "base_collection_code",
    "restricted",
    "customer_id",
    "legal_name",
    "party_name",
    "party_code",
    "base_metal",
    "base_stone",
    "item_size",
    "stamping_instruction",
    "customer_production_instruction",
    "design_production_instruction",
    *MEASURES,
    "make_type",
    "manufacturer",
)

# Foreign key -> (lookup kind, {master column: source column}).
LOOKUP_FOREIGN_KEYS = {
    "grp_no": (
        "product_group",
        {"main_group": "group_name", "sub_group": "lookup_name"},
    ),
    "base_desg_no": (
        "design",
        {"base_collection_name": "lookup_name", "base_collection_code": "lookup_code"},
    ),
    "base_metal_id": ("item", {"base_metal": "lookup_code"}),
    "base_stone_id": ("item", {"base_stone": "lookup_code"}),
    "item_size_id": ("size", {"item_size": "lookup_code"}),
    "make_type_no": ("make_type", {"make_type": "lookup_name"}),
}

# A style is dropped from the master if any of these keys has no match; `style_id` joins to its
# summary. Other unmatched keys only leave attributes blank.
REQUIRED_JOIN_KEYS = ("customer_id", "grp_no", "reference_id", "style_id")


@dataclass(frozen=True)
class MasterDatabase:
    """The five tables in the manufacturer's database that describe styles."""

    party_styles: DataFrame
    style_summaries: DataFrame
    house_styles: DataFrame
    parties: DataFrame
    master_lookups: DataFrame

    def __post_init__(self) -> None:
        tables = vars(self).items()
        require_columns(
            **{name: (table, DATABASE_COLUMNS[name]) for name, table in tables}
        )

    def link_targets(self) -> dict[str, DataFrame]:
        """Map each foreign key of a style to the table it references, in join order.

        Each table has one row per key value and uses the master's column names.
        """
        customers = self.parties.select(
            F.col("party_no").alias("customer_id"),
            F.coalesce(null_if_empty(F.col("legal_name")), "firm_name").alias(
                "legal_name"
            ),
            F.col("firm_name").alias("party_name"),
            "party_code",
        )
        manufacturers = self.parties.select(
            F.col("party_no").alias("company_id"),
            F.col("firm_name").alias("manufacturer"),
        )
        house_codes = self.house_styles.select(
            F.col("style_id").alias("reference_id"), "style_code"
        )
        return {
            "customer_id": customers,
            "style_id": self.style_summaries,
            "reference_id": house_codes,
            "company_id": manufacturers,
            **{
                key: get_lookup_table(self.master_lookups, key)
                for key in LOOKUP_FOREIGN_KEYS
            },
        }


def get_lookup_table(master_lookups: DataFrame, foreign_key: str) -> DataFrame:
    """Return the lookup table referenced by `foreign_key`, keyed by that column."""
    kind, columns = LOOKUP_FOREIGN_KEYS[foreign_key]
    return master_lookups.filter(F.col("kind") == kind).select(
        F.col("lookup_id").alias(foreign_key),
        *[F.col(source).alias(name) for name, source in columns.items()],
    )


def build_client_master(database: MasterDatabase, client: str) -> DataFrame:
    """Return the styles of every account whose legal name contains `client` (case-insensitive).

    Null strings become '' and null measures become 0. `master_pos` is a struct that sorts in
    master order. Conversions only need this sort key, so they avoid a global sort.
    """
    styles = database.party_styles
    for key, table in database.link_targets().items():
        styles = lookup(
            styles, table, [key], "inner" if key in REQUIRED_JOIN_KEYS else "left"
        )
    net_wt = (F.col("net_wt_base") + F.col("net_wt_not_base")).try_cast(WEIGHT)
    return (
        styles.filter(contains_ignore_case(F.col("legal_name"), client))
        .withColumn("net_wt", net_wt)
        .withColumns({name: zero_if_null(name) for name in MEASURES})
        .fillna("")
        .select(F.struct(*MASTER_ORDER).alias("master_pos"), *MASTER_COLUMNS)
    )


def build_numbered_master(database: MasterDatabase, client: str) -> DataFrame:
    """Build the client's master with `master_pos` as a 1-based row number."""
    styles = build_client_master(database, client).drop("master_pos")
    return number_rows(styles, [], MASTER_ORDER, "master_pos").select(
        "master_pos", *MASTER_COLUMNS
    )


def rank_xref_entries(xref: DataFrame) -> DataFrame:
    """Add the sort key `xref_pos`, matching the database's order: by house code, nulls first."""
    return xref.withColumn("xref_pos", F.struct("house_design_code"))

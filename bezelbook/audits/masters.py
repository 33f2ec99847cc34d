"""Audits of style master data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bezelbook.functions.numbers import zero_if_null
from bezelbook.functions.text import empty_if_null
from bezelbook.operators.joins import lookup
from bezelbook.operators.masters import REQUIRED_JOIN_KEYS, MasterDatabase
from bezelbook.operators.validation import get_style_values

_COMPARE_COLUMNS = ("wt", "pcs", "group")


def find_conflicting_styles(master: DataFrame) -> DataFrame:
    """Find styles with conflicting weight, pieces or category, with their first and last rows."""
    variants = (
        master.filter(F.col("style_code").isNotNull())
        .withColumnsRenamed(
            {"diamond_wt": "wt", "diamond_pcs": "pcs", "main_group": "group"}
        )
        .groupBy("style_code", *_COMPARE_COLUMNS)
        .agg(
            F.count("*").alias("rows"),
            F.min("master_pos").alias("lowest"),
            F.max("master_pos").alias("highest"),
        )
    )
    return (
        variants.groupBy("style_code")
        .agg(
            F.sum("rows").alias("master_rows"),
            F.count("*").alias("variants"),
            F.min("lowest").alias("first_pos"),
            F.max("highest").alias("last_pos"),
            *[
                F.min_by(name, "lowest").alias(f"first_{name}")
                for name in _COMPARE_COLUMNS
            ],
            *[
                F.max_by(name, "highest").alias(f"last_{name}")
                for name in _COMPARE_COLUMNS
            ],
        )
        .filter(F.col("variants") > 1)
    )


def detect_master_drift(
    file_master: DataFrame, database_master: DataFrame
) -> DataFrame:
    """Compare each style's values between the file and database masters.

    The database master has no nulls, so nulls are compared as 0 or ''.
    """

    def prepare_master(master: DataFrame, source: str) -> DataFrame:
        styles = (
            get_style_values(master)
            .filter(F.col("style_code") != "")
            .toDF("style_code", *_COMPARE_COLUMNS)
        )
        normalized = F.struct(
            zero_if_null("wt"), zero_if_null("pcs"), empty_if_null("group")
        )
        return styles.withColumn(source, normalized).withColumnsRenamed(
            {name: f"{source}_{name}" for name in _COMPARE_COLUMNS}
        )

    status = (
        F.when(F.col("db").isNull(), "file_only")
        .when(F.col("file").isNull(), "database_only")
        .when(F.col("file") == F.col("db"), "same")
        .otherwise("different")
    )
    return (
        prepare_master(file_master, "file")
        .join(prepare_master(database_master, "db"), "style_code", "full")
        .select(
            "style_code",
            status.alias("status"),
            *[
                f"{source}_{name}"
                for name in _COMPARE_COLUMNS
                for source in ("file", "db")
            ],
        )
    )


def find_broken_references(database: MasterDatabase) -> DataFrame:
    """Find broken foreign keys in party styles; `drops_style` flags those that exclude the style.

    A null counts as broken for required keys only.
    """
    styles, violations = database.party_styles, []
    for join_key, target in database.link_targets().items():
        styles = lookup(
            styles, target.withColumn(f"{join_key}_found", F.lit(True)), [join_key]
        )
        is_required = F.lit(join_key in REQUIRED_JOIN_KEYS)
        violation = F.struct(
            F.lit("summary" if join_key == "style_id" else join_key).alias("link"),
            F.col(join_key).alias("link_value"),
            is_required.alias("drops_style"),
        )
        is_broken = F.col(f"{join_key}_found").isNull() & (
            is_required | F.col(join_key).isNotNull()
        )
        violations.append(F.when(is_broken, violation))
    return styles.select("style_id", F.inline(F.array_compact(F.array(*violations))))

"""A persisted table of diamond values per style, updated by merging the edit feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bezelbook.functions.text import false_if_null
from bezelbook.operators.edits import get_latest_states
from bezelbook.operators.validation import get_style_values
from bezelbook.sinks.store import Store


@dataclass(frozen=True)
class StyleTable:
    """A style table with a quarantine for edits that have no style code.

    Deleted styles are kept as tombstones, so a late-arriving older edit cannot restore them.
    """

    styles: Store
    quarantine: Store

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "StyleTable":
        return cls(
            Store(spark, f"{folder}/current", "styles", ["style_code"]),
            Store(spark, f"{folder}/quarantine", "edits", ["edit_id"]),
        )

    def start_from(self, master: DataFrame) -> None:
        """Overwrite the whole table with the master's values."""
        styles = get_style_values(master).select(
            "style_code",
            F.lit(None).cast("bigint").alias("last_edit_id"),
            F.lit(None).cast("timestamp").alias("last_edited_at"),
            F.lit(False).alias("deleted"),
            F.col("master_wt").alias("diamond_wt"),
            F.col("master_pcs").alias("diamond_pcs"),
            F.lit(True).alias("in_master"),
        )
        self.styles.write({"styles": styles}, complete=True)

    def merge(self, edits: DataFrame) -> None:
        """Upsert or soft-delete styles using the edits that are newer than the stored version."""
        version = F.struct("last_edited_at", "last_edit_id")
        stored = self.styles.read().select(
            "style_code", "in_master", version.alias("stored")
        )
        updates = (
            get_latest_states(edits)
            .join(stored, "style_code", "left")
            .filter(F.col("stored.last_edit_id").isNull() | (version > F.col("stored")))
            .withColumn("in_master", false_if_null(F.col("in_master")))
            .drop("stored")
        )
        self.quarantine.write(
            {"edits": edits.filter(F.col("style_code").isNull()).distinct()}
        )
        self.styles.write({"styles": updates})

    def current(self) -> DataFrame:
        """Return the non-deleted styles with the `origin` of their values."""
        origin = (
            F.when(F.col("last_edit_id").isNull(), "unchanged")
            .when(F.col("in_master"), "updated")
            .otherwise("inserted")
        )
        return (
            self.styles.read()
            .filter(~F.col("deleted"))
            .withColumn("origin", origin)
            .select("style_code", "diamond_wt", "diamond_pcs", "last_edit_id", "origin")
        )

    def applied_to(self, master: DataFrame) -> DataFrame:
        """Join this table's current styles and diamond values to the master's other columns.

        Styles missing from the master get nulls in those columns, except for a `master_pos` of 0.
        """
        styles = self.current().select("style_code", "diamond_wt", "diamond_pcs")
        joined = styles.join(
            master.drop("diamond_wt", "diamond_pcs"), "style_code", "left"
        )
        return joined.fillna(0, ["master_pos"])

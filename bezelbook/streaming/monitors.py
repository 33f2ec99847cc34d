"""Streaming aggregations over incoming order rows and the style edit feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bezelbook.clients import DEFAULT_PROFILE, ClientProfile
from bezelbook.functions.dates import utc_hour
from bezelbook.functions.numbers import CELL_TOTAL, to_number, sum_or_zero
from bezelbook.operators.edits import get_latest_states
from bezelbook.sinks.store import Store
from bezelbook.staging import stage
from bezelbook.streaming.deliveries import deduplicate_deliveries
from bezelbook.streaming.runner import run_stream

ALERT_KEY = ["book_id", "ext_item_id"]

# Adaptive query execution is disabled in stateful streams, so skewed styles are salted manually.
_STYLE_SALT_BUCKETS = 8
_STYLES_PER_TASK = 25_000


def hour_store(spark: SparkSession, path: str) -> Store:
    return Store(spark, path, "hours", ["hour_start"])


def alert_store(spark: SparkSession, path: str) -> Store:
    return Store(spark, path, "alerts", ALERT_KEY)


def style_state_store(spark: SparkSession, path: str) -> Store:
    return Store(spark, path, "styles", ["style_code"])


def track_hourly_intake(
    rows_df: DataFrame,
    store: Store,
    profile: ClientProfile = DEFAULT_PROFILE,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert row counts, book counts and diamond carat totals per UTC hour of receipt.

    Streaming state holds the totals and book IDs for each hour, plus one deduplication bit per row.
    """
    is_diamond = F.col("item_id_stone").eqNullSafe(profile.diamond_stone)
    intake_df = rows_df.select(
        "book_id",
        "row_no",
        F.unix_seconds(utc_hour("received_at")).alias("hour"),
        is_diamond.alias("is_diamond"),
        F.when(is_diamond, F.col("qty_1")).alias("carats"),
    )
    distinct_books_df = intake_df.select("hour", "book_id").dropDuplicates()
    hourly_totals_df = (
        deduplicate_deliveries(intake_df)
        .unionByName(distinct_books_df, allowMissingColumns=True)
        .groupBy(F.timestamp_seconds("hour").alias("hour_start"))
        .agg(
            F.count("row_no").alias("row_count"),
            F.count_if(F.col("row_no").isNull()).alias("books"),
            F.count_if("is_diamond").alias("diamond_rows"),
            sum_or_zero(to_number(F.col("carats")))
            .cast(CELL_TOTAL)
            .alias("diamond_carats"),
        )
    )
    return run_stream(hourly_totals_df, store, interval=interval)


def raise_style_alerts(
    rows_df: DataFrame, master_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert one alert per book and single (non-composite) style missing from the master.

    Only unmatched rows reach streaming state, which holds the alerts and one deduplication bit
    per unmatched row. The master is snapshotted when the stream starts.
    """
    single_styles_df = rows_df.filter(~F.col("ext_item_id").rlike("[+&]")).select(
        *ALERT_KEY, "row_no", F.unix_micros("received_at").alias("received")
    )
    alerts_df = (
        deduplicate_deliveries(_filter_unknown_styles(single_styles_df, master_df))
        .groupBy(*ALERT_KEY)
        .agg(
            F.min("row_no").alias("first_row_no"),
            F.timestamp_micros(F.min("received")).alias("first_received_at"),
            F.count("*").alias("stone_rows"),
        )
    )
    return run_stream(alerts_df, store, interval=interval)


def track_style_edits(
    edits_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert each style's latest state. Streaming state holds one row per style."""
    return run_stream(get_latest_states(edits_df), store, interval=interval)


def _filter_unknown_styles(rows_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Return rows whose style is missing from the master, using a salted anti join.

    Each task processes a bounded partition of the master. A sort-merge join is forced because
    Spark's size estimate ignores salt replication, so it would otherwise broadcast a table many
    times larger than estimated.
    """
    styles_df = stage(
        master_df.select(F.col("style_code").alias("ext_item_id")).distinct()
    )
    parallelism = master_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, styles_df.count() // _STYLES_PER_TASK)
    join_keys = ["ext_item_id", "lane"]
    salted_styles_df = styles_df.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(_STYLE_SALT_BUCKETS - 1)))
    )
    return (
        rows_df.withColumn(
            "lane", F.pmod(F.hash("book_id", "row_no"), F.lit(_STYLE_SALT_BUCKETS))
        )
        .repartition(num_partitions, *join_keys)
        .join(
            salted_styles_df.repartition(num_partitions, *join_keys).hint("merge"),
            join_keys,
            "left_anti",
        )
        .drop("lane")
    )

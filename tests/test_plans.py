"""Check physical plan properties that results and run times on small inputs would not reveal."""

import re

import pytest
from pyspark.sql import functions as F

from bezelbook.operators.footers import deduplicate_body_rows
from bezelbook.operators.joins import compute_key_ranges, lookup, range_pruned_semi_join
from bezelbook.plans.conversion import Conversion, build_validated_units
from bezelbook.plans.merging import Merge
from bezelbook.queries import lines
from bezelbook.queries.inputs import OPTIONS, Inputs
from bezelbook.staging import stage
from tests.support.session import configured

JIT_LIMIT_BYTES = 8000


@pytest.fixture
def inputs(spark, awkward_dir) -> Inputs:
    return Inputs(spark, awkward_dir)


@pytest.fixture
def explain(spark, capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_conversion_avoids_python_udfs_and_forced_broadcasts(
    inputs, explain, like_a_cluster
):
    plan = explain(
        build_validated_units(inputs["order_rows"], inputs.file_masters(), OPTIONS)
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|Broadcast|SinglePartition", plan
    )
    assert "EqualTo(item_id_stone,DRD-IGI)" in plan


def test_footers_and_fill_counts_are_computed_in_one_scan(
    inputs, monkeypatch, like_a_cluster
):
    def count_scans(df) -> int:
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().executedPlan().toString()
        return len(re.findall(r"FileScan parquet \[book_id#\d+L,row_no#", plan))

    def stage_spy(df):
        staged.append(df)
        return stage(df)

    staged = []
    monkeypatch.setattr("bezelbook.operators.lines.stage", stage_spy)
    units = build_validated_units(inputs["order_rows"], inputs.file_masters(), OPTIONS)
    assert [count_scans(df) for df in (*staged, units)] == [1, 2]


def test_query_prunes_unused_columns(spark, awkward_dir, explain):
    plan = explain(lines.decode_item_codes(spark, awkward_dir))
    scanned_columns = re.findall(
        r"(\w+):", "".join(re.findall(r"ReadSchema: struct(<.*>)", plan))
    )
    assert set(scanned_columns) == {"book_id", "row_no", "wo_srl", "item_id"}


def test_rows_are_deduplicated_before_shuffle(inputs, explain):
    plan = explain(deduplicate_body_rows(inputs["order_rows"], inputs["order_rows"], 4))
    assert re.search(
        r"hashpartitioning\(book_id\S+ row_no.*\n.*WindowGroupLimit.* Partial", plan
    )


def test_lookup_uses_skew_join_even_between_aggregations(
    spark, explain, like_a_cluster
):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    rows = spark.range(0, 90_000, numPartitions=8).select(
        key, F.md5(F.bin("id")).alias("text")
    )
    lookup_df = spark.range(1000).groupBy(F.col("id").cast("int").alias("key")).count()
    skew_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with configured(spark, skew_conf):
        totals = (
            lookup(rows, lookup_df, ["key"])
            .groupBy("key")
            .agg(F.sum("count"), F.max("text"))
        )
        assert sum(count for _, count, _ in totals.collect()) == 90_000
        assert "skew=true" in explain(totals)


def test_outlier_key_does_not_defeat_range_pruning(spark, inputs, explain):
    books = spark.range(5000, 5100).union(spark.range(3, 4)).toDF("book_id")
    assert compute_key_ranges(books, "book_id") == [(3, 3), (5000, 5099)]
    plan = explain(range_pruned_semi_join(inputs["order_rows"], books))
    assert (
        "LessThanOrEqual(book_id,3)" in plan
        and "GreaterThanOrEqual(book_id,5000)" in plan
    )


def test_codegen_methods_stay_below_jit_size_limit(spark, inputs, explain):
    outputs = [
        Conversion.of(inputs["order_rows"], inputs.file_masters(), OPTIONS),
        Merge.of(inputs["sheet_rows"], inputs["uploads"], OPTIONS),
    ]
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        units = build_validated_units(
            inputs["order_rows"], inputs.file_masters(), OPTIONS
        )
        for df in (units, *[output.orders() for output in outputs]):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", explain(df, "codegen")
            )
            assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES

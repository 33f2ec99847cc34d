"""The style alert stream never loads the entire style master into a single task."""

import re

from pyspark.sql import functions as F

from bezelbook.sources.tables import Tables
from bezelbook.streaming import monitors
from tests.support.compare import assert_rows
from tests.support.frames import order_rows


def test_partition_count_scales_with_style_master_size(spark, tmp_path, capsys):
    styles = ["S1", "S399999", "X", "X", "X+Y", None, ""]
    orders_df = order_rows(spark, {1: [{"ext_item_id": style} for style in styles]})
    orders_df.union(orders_df).write.parquet(str(tmp_path / "order_rows.parquet"))
    master_df = spark.range(400_000).select(
        F.concat(F.lit("S"), "id").alias("style_code")
    )
    stream_df = Tables(spark, str(tmp_path)).stream("order_rows")
    store = monitors.alert_store(spark, str(tmp_path / "alerts"))

    monitors.raise_style_alerts(stream_df, master_df, store).explain()

    plan = capsys.readouterr().out
    partition_counts = re.findall(
        r"hashpartitioning\(ext_item_id#\d+, lane#\d+, (\d+)\)", plan
    )
    assert (
        "Broadcast" not in plan
        and len(partition_counts) == 2
        and min(map(int, partition_counts)) >= 16
    )
    alerts_df = store.read().select("ext_item_id", "first_row_no", "stone_rows")
    assert_rows(alerts_df, [("X", 3, 2), ("", 7, 1)])

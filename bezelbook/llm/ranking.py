"""Running totals in hash order for groups of any size, using a single shuffle of the rows."""

from collections.abc import Sequence
from itertools import accumulate, pairwise
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bezelbook.llm.frames import long_array

_BUCKETS_PER_PARTITION = 8


def with_offsets(df: DataFrame, group_row_counts: Sequence[int]) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `size` within each `group`, ordered by `draw`.

    Groups are numbered from 0 and index into `group_row_counts`. `draw` is a 64-bit hash, so
    equal-width ranges have similar row counts and large groups can be split into buckets without
    sampling. Each bucket is sorted independently and starts at the previous bucket's end offset.
    Only the bucket totals, a few per shuffle partition, are collected to the driver.

    If any group is split, `df` is evaluated twice and must be deterministic.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_bucket = max(
        1, ceil(sum(group_row_counts) / (num_partitions * _BUCKETS_PER_PARTITION))
    )
    bucket_counts = [ceil(count / rows_per_bucket) for count in group_row_counts]
    first_buckets = list(accumulate(bucket_counts, initial=0))
    num_buckets, first_bucket = (
        F.get(long_array(values), F.col("group"))
        for values in (bucket_counts, first_buckets)
    )
    top_bits = F.shiftright("draw", 33) + 2**30
    bucketed_df = df.withColumn(
        "lane", (first_bucket + F.shiftright(top_bits * num_buckets, 31)).cast("int")
    )

    bucket_totals = {}
    if max(bucket_counts) > 1:
        bucket_totals = dict(
            bucketed_df.groupBy(F.when(num_buckets > 1, F.col("lane")))
            .sum("size")
            .collect()
        )
    bucket_offsets = [
        start
        for first, end in pairwise(first_buckets)
        if first < end
        for start in accumulate(
            (bucket_totals.get(bucket, 0) for bucket in range(first, end - 1)),
            initial=0,
        )
    ]
    bucket_window = Window.partitionBy("lane").orderBy("draw", "size")
    local_offset = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size")
    return bucketed_df.withColumn(
        "offset", F.get(long_array(bucket_offsets), "lane") + local_offset
    ).drop("lane")

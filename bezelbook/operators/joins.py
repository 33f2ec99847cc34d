"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROUTE = "_route"
_TILE = "_tile"
_TILE_ROWS = 64
_KEY_CELL_BITS = 14
_KEY_RANGES = 32


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join `rows` to a table with few rows per key, allowing skewed partitions to be split.

    No broadcast hint is used: Spark broadcasts a side when it measures it as small enough.
    Otherwise adaptive query execution splits skewed partitions, but only if both sides come
    directly from a shuffle and no downstream step relies on the join's partitioning. Aggregating
    by the key just before or after the join would silently disable this. Adding a hash of a key as
    an extra join key gives the join its own partitioning without changing the result.
    """
    # Cast to string so that int and bigint keys hash to the same value.
    key_hash = F.hash(
        F.col(keys[0]).cast("string"), F.lit(",".join([how, *table.columns]))
    )
    return (
        rows.withColumn(_ROUTE, key_hash)
        .join(table.withColumn(_ROUTE, key_hash), [*keys, _ROUTE], how)
        .drop(_ROUTE)
    )


def semi_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys exist in `table`."""
    return lookup(rows, table.select(*keys).distinct(), keys, "left_semi")


def unmatched(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not exist in `table` (left anti join)."""
    return lookup(rows, table.select(*keys).distinct(), keys, "left_anti")


def flag_matches(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add the boolean column `flag`, which is true if the row's keys exist in `table`."""
    distinct_keys = table.select(*keys).distinct().withColumn(flag, F.lit(True))
    return lookup(rows, distinct_keys, keys).withColumn(flag, F.col(flag).isNotNull())


def range_pruned_semi_join(
    rows: DataFrame, table: DataFrame, key: str = "book_id"
) -> DataFrame:
    """Apply `semi_join` on an integer key whose values form a few clusters, as in a micro-batch.

    The key ranges are computed first and applied as a filter, so the scan of `rows` can skip most
    files. A few outlier keys get their own ranges, so the gaps between them are still pruned.
    """
    range_filters = [
        F.col(key).between(low, high) for low, high in compute_key_ranges(table, key)
    ]
    return semi_join(
        rows.filter(reduce(or_, range_filters, F.lit(False))), table, [key]
    )


def compute_key_ranges(table: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return a bounded number of ranges that cover all keys and exclude the widest gaps."""
    low, high = table.agg(F.min(key), F.max(key)).first()
    if low is None:
        return []
    bucket = F.shiftright(key, max((high - low).bit_length() - _KEY_CELL_BITS, 0))
    bucket_ranges = sorted(table.groupBy(bucket).agg(F.min(key), F.max(key)).collect())
    gaps = [(previous[2], current[1]) for previous, current in pairwise(bucket_ranges)]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _KEY_RANGES - 1]
    )
    bounds = [
        low,
        *[bound for gap in widest_gaps if gap[1] - gap[0] > 1 for bound in gap],
        high,
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    count_column: str,
    right_id: str,
) -> DataFrame:
    """Inner-join with salting, to spread keys that may be skewed on both sides across tasks.

    Both sides must have `count_column`, the approximate number of right rows for the key. Right
    rows are hashed into small salt buckets by `right_id`, and each left row is replicated to every
    bucket of its key.
    """
    num_buckets = F.ceil(F.col(count_column) / _TILE_ROWS)
    replicated_left = left.withColumn(
        _TILE, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    salted_right = right.withColumn(
        _TILE, F.pmod(F.xxhash64(right_id), num_buckets)
    ).drop(count_column)
    return replicated_left.join(salted_right.hint("merge"), [*keys, _TILE]).drop(
        _TILE, count_column
    )

"""Order-dependent operations that never sort a whole group in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bezelbook.staging import stage

_SLICE = "_slice"
_WHOLE = "_whole"


def top_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based rank in `place`.

    Spark also applies the limit before the shuffle, so each task shuffles few rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def get_first_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with all its columns. Null keys form their own group."""
    return top_rows(df, keys, order, 1).drop("place")


class SlicedWindow:
    """Running totals and previous/next non-null values over groups of any size, or a whole table.

    `slice` range-partitions the rows into equally sized slices by (keys, order), so a skewed group
    spans many slices. The other methods take its result, optionally filtered. They apply a regular
    window within each slice and combine it with a summary that has one row per group and slice.

    Keys must not be null. The `order` columns sort ascending and must be unique within a group.
    """

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        self._sort = [*keys, *order]
        self._keys = list(keys) or [_WHOLE]
        self._order = list(order)

    def slice(self, df: DataFrame) -> DataFrame:
        """Assign rows to slices. Range bounds are sampled, so stage them to keep them stable."""
        partitioned = df.repartitionByRange(*self._sort)
        return stage(
            partitioned.withColumns(
                {_SLICE: F.spark_partition_id(), _WHOLE: F.lit(True)}
            )
        )

    def running_totals(self, sliced: DataFrame, **amounts: Column) -> DataFrame:
        """Add the cumulative sum of each amount within the group, including the current row."""
        running_window = self._within_slice(F.asc).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return self._complete(
            sliced,
            within={
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            },
            summary={name: F.sum(amount) for name, amount in amounts.items()},
            carry=lambda name: F.sum(name).over(self._passed_slices(F.asc)),
            combine=lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
        )

    def previous(self, sliced: DataFrame, **values: Column) -> DataFrame:
        """Add the previous non-null value of each expression within the group."""
        return self._nearest(sliced, values, F.asc, F.max_by)

    def following(self, sliced: DataFrame, **values: Column) -> DataFrame:
        """Add the next non-null value of each expression within the group."""
        return self._nearest(sliced, values, F.desc, F.min_by)

    def _nearest(
        self,
        sliced: DataFrame,
        values: Mapping[str, Column],
        direction: Callable,
        last_by: Callable,
    ) -> DataFrame:
        preceding_window = self._within_slice(direction).rowsBetween(
            Window.unboundedPreceding, -1
        )
        sort_key = F.struct(*self._order)
        return self._complete(
            sliced,
            within={
                name: F.last(value, True).over(preceding_window)
                for name, value in values.items()
            },
            summary={
                name: last_by(value, F.when(value.isNotNull(), sort_key))
                for name, value in values.items()
            },
            carry=lambda name: F.last(name, True).over(self._passed_slices(direction)),
            combine=F.coalesce,
        )

    def _complete(
        self,
        sliced: DataFrame,
        within: Mapping[str, Column],
        summary: Mapping[str, Column],
        carry: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        slice_keys = [*self._keys, _SLICE]
        carry_values = (
            sliced.groupBy(*slice_keys)
            .agg(*[value.alias(name) for name, value in summary.items()])
            .select(
                *slice_keys,
                F.struct(*[carry(name).alias(name) for name in summary]).alias("_carry")
            )
        )
        combined = {
            name: combine(expr, F.col("_carry")[name]) for name, expr in within.items()
        }
        return (
            sliced.join(carry_values, slice_keys).withColumns(combined).drop("_carry")
        )

    def _within_slice(self, direction: Callable) -> WindowSpec:
        return Window.partitionBy(*self._keys, _SLICE).orderBy(
            *map(direction, self._order)
        )

    def _passed_slices(self, direction: Callable) -> WindowSpec:
        window = Window.partitionBy(*self._keys).orderBy(direction(_SLICE))
        return window.rowsBetween(Window.unboundedPreceding, -1)


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add the column `name` with a 1-based row number per group, or globally if `keys` is empty.

    Keys must not be null. The sort is range-partitioned, so a skewed group spans many tasks.
    """
    sorted_rows = df.orderBy(*keys, *order)
    return number_rows_across_slices(sorted_rows, keys, F.spark_partition_id(), name)


def number_rows_across_slices(
    df: DataFrame, keys: Sequence[str], slice_id: Column, name: str
) -> DataFrame:
    """Number each group's rows in their existing order, consecutively across slices.

    A group's rows in a slice must be contiguous within one partition, as they are in a sorted
    range or an unsplit file. Only the per-slice row counts go through a window.
    """
    position_columns = {
        name: F.monotonically_increasing_id(),
        _SLICE: slice_id,
        _WHOLE: F.lit(True),
    }
    sliced = stage(df.withColumns(position_columns))
    group_keys = list(keys) or [_WHOLE]
    last_row_number = F.sum("rows").over(
        Window.partitionBy(*group_keys).orderBy(_SLICE)
    )
    offsets = (
        sliced.groupBy(*group_keys, _SLICE)
        .agg(F.count("*").alias("rows"), F.max(name).alias("last_id"))
        .select(
            *group_keys, _SLICE, (last_row_number - F.col("last_id")).alias("_shift")
        )
    )
    with_offsets = sliced.join(offsets, [*group_keys, _SLICE])
    return with_offsets.select(*df.columns, (F.col(name) + F.col("_shift")).alias(name))

"""Sets of row numbers encoded as bitmasks, one per block of 64 row numbers.

Duplicate rows set the same bit, so masks support distinct counts with partial aggregation. Each
block is reduced to a single value before it is shuffled or stored as streaming state.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 64


def block_start_row() -> Column:
    """Return the first row number of the row's block, for use as a grouping key."""
    return F.col("row_no").bitwiseAND(-_BITS).alias("base")


def row_bitmask(condition: Column | None = None) -> Column:
    """Aggregate a block's rows into a bitmask, optionally filtered by `condition`."""
    return F.bit_or(
        row_bit() if condition is None else F.when(condition, row_bit()).otherwise(0)
    )


def mask_contains_row(mask: Column) -> Column:
    """Check whether the row's bit is set in a mask for its block."""
    return mask.bitwiseAND(row_bit()) != 0


def nth_highest_row(mask: Column, n: Column) -> Column:
    """Return the row number of the n-th highest set bit by counting the binary digits after it."""
    bits = F.bin(mask)
    higher_bits = F.call_function("substring_index", bits, F.lit("1"), n)
    return F.col("base") + (F.length(bits) - F.length(higher_bits) - 1)


def row_bit() -> Column:
    """Return a mask with only the current row's bit set."""
    return _shift_left(1, F.col("row_no").bitwiseAND(_BITS - 1))


def _shift_left(value: int, num_bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("long"), num_bits.cast("int"))

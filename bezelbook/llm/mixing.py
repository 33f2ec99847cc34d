"""Interleave sources at target weights using Pfair scheduling (Baruah et al., 1996).

Block `k` (zero-based) of a source with weight `w` is released at slot `floor(k / w)` and is due
before slot `ceil((k + 1) / w)`. Each slot takes the released block with the earliest deadline. No
deadline is missed, so after `t` slots a source's block count differs from `w * t` by less than one.

Weights are expressed as integer shares of a period, so the schedule is periodic. One period is
computed from the weights alone; each row's slot is then derived from its offset within its source.
"""

import heapq
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, chain
from math import ceil, floor, isfinite, lcm

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bezelbook.llm.frames import constant_table, long_array, pack_row, unpack_row
from bezelbook.llm.ranking import with_offsets

# Maximum schedule period. Sets the resolution of the weights and limits the number of sources.
MAX_PERIOD = 20_000

Weights = Mapping[str | None, float]


def schedule_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 1,
    size: str | None = None,
    identity: Sequence[str] = ("doc_id",),
    seed: int = 0,
    budget: int | None = None,
) -> DataFrame:
    """Assign each row a position in a stream that keeps every `source` at its target weight.

    Each source's rows are ordered by a hash of `identity` and split into blocks of `block_size`,
    measured in rows or in units of the `size` column. A row belongs to the block in which it
    starts, and a size that is null or below 1 counts as 1. The added columns are:

    - `weight`: the source's share. Shares finer than 1 / `MAX_PERIOD` are rounded.
    - `block`, its `release` and `deadline`, and the row's `block_offset` within it.
    - `slot`: when the block is scheduled. Sort by `slot` and `block_offset` to get the stream.
      An exhausted source leaves empty slots, which redistributes its weight proportionally.
    - `in_mix`: whether the block is among the first `budget` scheduled, ignoring empty slots.
      Without a budget, whether it is scheduled before any source is exhausted.

    Use the key None for the null source. The weight of a source with no rows is redistributed.
    Rows from unweighted sources are kept, with null schedule columns and `in_mix` false. Rows with
    the same `identity` are adjacent, in arbitrary order. Empty input returns an empty result.
    """
    if block_size < 1 or not all(
        isfinite(weight) and weight >= 0 for weight in weights.values()
    ):
        raise ValueError(
            "block_size must be positive, and weights finite and not negative"
        )
    if budget is not None and budget < 0:
        raise ValueError("budget must not be negative")
    sources = sorted(
        (name for name, weight in weights.items() if weight > 0), key=_nulls_first
    )
    if len(sources) > MAX_PERIOD:
        raise ValueError(f"at most {MAX_PERIOD} sources can be mixed")

    unweighted_group = len(sources)
    source_groups = constant_table(
        docs.sparkSession, enumerate(sources), "group int, name string"
    )
    rows = (
        pack_row(
            docs,
            source=F.col("source").cast("string"),
            draw=F.xxhash64(*identity, F.lit(seed)),
            size=F.greatest(F.col(size).cast("bigint"), F.lit(1)) if size else F.lit(1),
        )
        .join(
            F.broadcast(source_groups),
            F.col("source").eqNullSafe(F.col("name")),
            "left",
        )
        .withColumn("group", F.coalesce("group", F.lit(unweighted_group)))
    )
    row_counts = [0] * (unweighted_group + 1)
    block_counts = [0] * (unweighted_group + 1)
    for group, count, total_size in (
        rows.groupBy("group").agg(F.count("*"), F.sum("size")).collect()
    ):
        row_counts[group], block_counts[group] = count, -(-total_size // block_size)

    active_weights = [
        weights[name] if block_counts[group] else 0
        for group, name in enumerate(sources)
    ]
    schedule_cols = _build_schedule_columns(
        apportion_slots([*active_weights, 0]), block_counts, block_size, budget
    )
    return unpack_row(
        with_offsets(rows, row_counts).withColumns(schedule_cols), *schedule_cols
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 1,
    size: str | None = None,
    identity: Sequence[str] = ("doc_id",),
    seed: int = 0,
    budget: int | None = None,
) -> DataFrame:
    """Return the `in_mix` rows, unchanged and in schedule order, for up to `budget` blocks.

    Without a budget, return the longest stream that satisfies every weight. A single
    underrepresented source can make that stream very short.
    """
    rows = pack_row(
        docs,
        source=F.col("source"),
        identity=F.struct(*identity),
        size=F.col(size) if size else F.lit(1),
    )
    scheduled = schedule_sources(
        rows, weights, block_size, "size", ["identity"], seed, budget
    )
    return unpack_row(scheduled.filter("in_mix").orderBy("slot", "block_offset"))


def compute_temperature_weights(docs: DataFrame, temperature: float = 2.0) -> Weights:
    """Weight each source by its row count raised to the power of 1 / `temperature`.

    A temperature of 1 preserves the source distribution; higher values upweight small sources.
    """
    return {
        name: count ** (1 / temperature)
        for name, count in _count_rows_by_source(docs).items()
    }


def compute_row_budget(docs: DataFrame, weights: Weights) -> int:
    """Return the total row count after capping each source at its weighted share of all rows.

    A corpus that already matches the weights is kept in full, and a rare source reduces the budget
    by at most its weighted share.
    """
    counts = _count_rows_by_source(docs)
    rows_per_weight = sum(counts.values()) / (
        sum(weights.get(name, 0) for name in counts) or 1
    )
    return sum(
        min(count, ceil(weights.get(name, 0) * rows_per_weight))
        for name, count in counts.items()
    )


def apportion_slots(weights: Sequence[float]) -> list[int]:
    """Convert weights to slots per period, rounding if the exact period exceeds `MAX_PERIOD`.

    Rounding uses the largest remainder method and gives every positive weight at least one slot.
    """
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights) or 1
    exact_weights = [weight / total for weight in exact_weights]
    period = lcm(*(weight.denominator for weight in exact_weights))
    if period <= MAX_PERIOD:
        return [int(weight * period) for weight in exact_weights]

    quotas = [weight * MAX_PERIOD for weight in exact_weights]
    shares = [max(floor(quota), 1) if quota else 0 for quota in quotas]
    sources_by_remainder = sorted(
        range(len(shares)), key=lambda source: shares[source] - quotas[source]
    )
    for source in sources_by_remainder[: max(MAX_PERIOD - sum(shares), 0)]:
        shares[source] += 1
    return shares


def earliest_deadline_first(shares: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each source in one period, breaking ties by source index."""
    period = sum(shares)
    slots_by_source: list[list[int]] = [[] for _ in shares]
    release_queue = [(0, source) for source, share in enumerate(shares) if share]
    ready_queue: list[tuple[int, int]] = []
    for slot in range(period):
        while release_queue and release_queue[0][0] <= slot:
            _, source = heapq.heappop(release_queue)
            deadline = -(-(len(slots_by_source[source]) + 1) * period // shares[source])
            heapq.heappush(ready_queue, (deadline, source))
        _, source = heapq.heappop(ready_queue)
        slots_by_source[source].append(slot)
        heapq.heappush(
            release_queue,
            (len(slots_by_source[source]) * period // shares[source], source),
        )
    return slots_by_source


def _count_rows_by_source(docs: DataFrame) -> dict[str | None, int]:
    source = F.col("source").cast("string")
    counts = docs.groupBy(source).count().limit(MAX_PERIOD + 1).collect()
    if len(counts) > MAX_PERIOD:
        raise ValueError(f"at most {MAX_PERIOD} sources can be mixed")
    return dict(counts)


def _find_mix_end_slot(
    slots_by_source: list[list[int]], block_counts: list[int], budget: int | None
) -> int:
    """Return the exclusive end slot for `budget` blocks, or the first empty slot if it is None."""
    period = sum(map(len, slots_by_source))
    sources = [
        (slots, count)
        for slots, count in zip(slots_by_source, block_counts, strict=True)
        if slots
    ]
    first_empty_slots = [
        count // len(slots) * period + slots[count % len(slots)]
        for slots, count in sources
    ]
    if budget is None:
        return min(first_empty_slots, default=0)

    def count_blocks_before(slot: int) -> int:
        periods, remainder = divmod(slot, period)
        return sum(
            min(periods * len(slots) + bisect_left(slots, remainder), count)
            for slots, count in sources
        )

    return bisect_left(
        range(max(first_empty_slots, default=0)), budget, key=count_blocks_before
    )


def _build_schedule_columns(
    shares: list[int], block_counts: list[int], block_size: int, budget: int | None
) -> dict[str, Column]:
    """Build the schedule columns from each row's `group` and its `offset` within that group."""
    period = sum(shares)
    slots_by_source = earliest_deadline_first(shares)
    share = F.nullif(F.get(long_array(shares), F.col("group")), F.lit(0))
    start_index = F.get(long_array(accumulate(shares, initial=0)), F.col("group"))
    offset = F.when(share.isNotNull(), F.col("offset"))
    block = _integer_divide(offset, F.lit(block_size))
    slot_index = (start_index + block % share).cast("int")
    slot = _integer_divide(block, share) * period + F.get(
        long_array(chain(*slots_by_source)), slot_index
    )
    return {
        "weight": share / max(period, 1),
        "block": block,
        "block_offset": offset % block_size,
        "release": _integer_divide(block * period, share),
        "deadline": _integer_divide((block + 1) * period + share - 1, share),
        "slot": slot,
        "in_mix": F.coalesce(
            slot < _find_mix_end_slot(slots_by_source, block_counts, budget),
            F.lit(False),
        ),
    }


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _nulls_first(name: str | None) -> tuple[bool, str]:
    return name is not None, name or ""

"""Order-independent group hashes that support partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGEST_SEGMENTS = 5
_SEGMENT_HEX_DIGITS = 7


def unordered_digest(value: Column) -> Column:
    """Aggregate a group's string values into an order-independent digest.

    Sums 140 bits of each value's SHA-256 hash, in segments small enough to avoid overflow.
    """
    digest = F.sha2(value, 256)
    segments = [
        F.substring(digest, 1 + i * _SEGMENT_HEX_DIGITS, _SEGMENT_HEX_DIGITS)
        for i in range(_DIGEST_SEGMENTS)
    ]
    midpoint = 16**_SEGMENT_HEX_DIGITS // 2
    return F.array(
        *[
            F.sum(F.conv(segment, 16, 10).cast("long") - midpoint)
            for segment in segments
        ]
    )

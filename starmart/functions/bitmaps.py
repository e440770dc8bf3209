"""Integer sets stored as 64-bit bitmaps, one per bucket of 64 consecutive values.

Sequential keys fill their buckets densely, so grouping by bucket instead of by key shuffles up to
64 times fewer groups while still giving exact results.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftright


def bitmap_bucket(value_col: str) -> Column:
    """Return the bucket index of an integer."""
    return shiftright(value_col, 6)


def bitmap_agg(value_col: str, condition: str = "true") -> Column:
    """Aggregate one bucket's integers into a bitmap, using only rows that match `condition`."""
    return expr(
        f"bit_or(IF({condition}, shiftleft(1L, CAST({value_col} & 63 AS int)), 0))"
    )


def bitmap_contains(value_col: str, bitmap_col: str) -> Column:
    """Return whether the integer's bit is set in its bucket's bitmap."""
    return expr(f"bit_get({bitmap_col}, CAST({value_col} & 63 AS int)) = 1")

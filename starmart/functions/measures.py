"""Flags and percentages."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, greatest, isnotnull, isnull, least, lit

from starmart.functions import ColumnOrName


def delivery_flags(shipped_date: ColumnOrName) -> tuple[Column, Column]:
    """Return 0/1 delivered and not-delivered flags from the shipped date, ignoring the status."""
    return isnotnull(shipped_date).cast("int"), isnull(shipped_date).cast("int")


def clip_flag(measure: ColumnOrName) -> Column:
    """Clip a measure to the range [0, 1], treating null as 0."""
    return least(greatest(measure, lit(0)), lit(1))


def safe_percent(part: Column, total: Column, scale: int) -> Column:
    """Return `100 * part / max(total, 1)` as a decimal, rounded half to even to `scale` places.

    Decimals are used because floating-point error can fall on either side of a tie such as 0.15.
    """
    ratio = (part * 100).cast("decimal(19,0)") / greatest(total, lit(1)).cast(
        "decimal(19,0)"
    )
    return bround(ratio, scale)

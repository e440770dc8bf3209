"""Date parts and labels, all independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    get,
    lit,
    month,
    quarter,
    split,
    trunc,
    weekday,
    year,
)

from starmart.functions import ColumnOrName

# English month and weekday names, in calendar order.
MONTH_NAMES = tuple(
    "January February March April May June July August September October November December".split()
)
SHORT_MONTH_NAMES = tuple(name[:3] for name in MONTH_NAMES)
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def date_key(date_col: ColumnOrName) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(date_col, "month")


def is_weekend(date_col: ColumnOrName) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return weekday(date_col) >= WEEKDAY_NAMES.index("Saturday")


def month_name(date_col: ColumnOrName) -> Column:
    """Return the full English month name of the date."""
    return get(split(lit(" ".join(MONTH_NAMES)), " "), month(date_col) - 1)


def date_parts(date_col: ColumnOrName) -> dict[str, Column]:
    """Return the date dimension attributes. `day_of_week` runs from 1 (Monday) to 7 (Sunday)."""
    return {
        "year": year(date_col),
        "quarter": quarter(date_col),
        "month": month(date_col),
        "month_name": month_name(date_col),
        "day": dayofmonth(date_col),
        "day_of_week": weekday(date_col) + 1,
        "is_weekend": is_weekend(date_col).cast("int"),
    }

"""The date dimension, at daily grain."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, raise_error, sequence, when

from starmart.functions.cells import parse_date
from starmart.functions.dates import date_key, date_parts
from starmart.model.orders import DATE_COLUMNS
from starmart.model.tables import DIM_DATE
from starmart.operators.columns import add_missing_columns
from starmart.sources.schemas import DB_ORDERS, XL_ORDERS


def date_bounds(db_orders: DataFrame, xl_orders: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest order, ship or due date across both sources.

    Spreadsheet date strings have low cardinality, so they are deduplicated before parsing.
    """
    date_columns = ", ".join(DATE_COLUMNS)
    db_bounds = add_missing_columns(db_orders, DB_ORDERS).selectExpr(
        f"date(min(least({date_columns}))) AS first_day",
        f"date(max(greatest({date_columns}))) AS last_day",
    )
    sheet_orders = add_missing_columns(xl_orders, XL_ORDERS)
    date_strings = sheet_orders.selectExpr(f"explode(array({date_columns})) AS day")
    sheet_dates = date_strings.distinct().withColumn("day", parse_date("day"))
    return db_bounds.union(sheet_dates.selectExpr("day", "day")).selectExpr(
        "min(first_day) AS first_day", "max(last_day) AS last_day"
    )


def widen_bounds(bounds: DataFrame, orders: DataFrame) -> DataFrame:
    """Extend the result of `date_bounds` to cover every date in the transformed `orders`."""
    date_columns = ", ".join(name for name in DATE_COLUMNS if name in orders.columns)
    return bounds.union(
        orders.selectExpr(f"least({date_columns})", f"greatest({date_columns})")
    ).selectExpr("min(first_day) AS first_day", "max(last_day) AS last_day")


def build_calendar(
    bounds: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Build one row per day within `bounds`, optionally overridden by `first_day` and `last_day`.

    Reversed bounds yield no rows. Evaluation fails if the orders contain no valid date, even when
    both bounds are overridden.
    """
    no_dates_error = raise_error(
        lit("the orders hold no valid date from which to build a calendar")
    )
    start = lit(first_day) if first_day else bounds.first_day
    end = lit(last_day) if last_day else bounds.last_day
    days = when(bounds.first_day.isNull(), no_dates_error).when(
        start <= end, sequence(start, end)
    )
    date_spine = bounds.select(explode(days).alias("date_value"))
    return with_date_attributes(date_spine).selectExpr(*DIM_DATE.columns)


def with_date_attributes(df: DataFrame) -> DataFrame:
    """Add the date key and calendar attributes derived from `date_value`."""
    return df.withColumns(
        {"date_key": date_key(df.date_value), **date_parts(df.date_value)}
    )

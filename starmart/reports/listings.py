"""Order-level listings and filter options."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc_nulls_last, expr, row_number

from starmart.operators.columns import drop_null_keys, select_existing_columns
from starmart.operators.numbering import number_rows
from starmart.operators.ranking import top_n
from starmart.reports.selection import FILTER_FIELDS, Selection
from starmart.storage.scratch import materialize

LATEST_ORDERS_LIMIT = 200
LISTED_COLUMNS = (
    "order_id",
    "date_value",
    "company",
    "employee",
    "delivered_flag",
    "not_delivered_flag",
    "region_name",
    "territory_name",
    "country_region",
)
OPTION_FIELDS = (*FILTER_FIELDS, "country_region")


def filter_orders(view: DataFrame, selection: Selection) -> DataFrame:
    """Return the `LISTED_COLUMNS` of the orders that match `selection`."""
    return select_existing_columns(selection.apply(view), LISTED_COLUMNS)


def select_most_recent(view: DataFrame, limit: int = LATEST_ORDERS_LIMIT) -> DataFrame:
    """Return the most recent orders with all columns and their `position`."""
    return top_n(view, limit, desc_nulls_last("date_value"), "order_id")


def latest_orders(view: DataFrame, limit: int = LATEST_ORDERS_LIMIT) -> DataFrame:
    """Return the `LISTED_COLUMNS` and `position` of the most recent orders."""
    return select_existing_columns(
        select_most_recent(view, limit), (*LISTED_COLUMNS, "position")
    )


def order_details(
    view: DataFrame,
    columns: Sequence[str] = LISTED_COLUMNS,
    unjoined: DataFrame | None = None,
) -> DataFrame:
    """Return all orders with a `position`: newest first, null dates last, ties broken by order id.

    Requested columns missing from the view are skipped. `unjoined` optionally provides the same
    orders before their joins, which makes the positions cheaper to compute.
    """
    keys = _with_age(view if unjoined is None else unjoined)
    numbered = number_rows(
        _with_age(view), "position", ["_age", "order_id"], measure_on=keys
    )
    return select_existing_columns(numbered, (*columns, "position"))


def field_values(rows: DataFrame) -> DataFrame:
    """Return the distinct non-null values, as strings, of each option field present in `rows`."""
    fields = [field for field in OPTION_FIELDS if field in rows.columns]
    string_values = rows.selectExpr(
        *(f"CAST({field} AS string) AS {field}" for field in fields)
    )
    return drop_null_keys(
        string_values.unpivot([], fields, "field", "value"), "value"
    ).distinct()


def rank_filter_options(values: DataFrame) -> DataFrame:
    """Add a per-field `position` to the output of `field_values`, sorting years numerically.

    Years and locations have low cardinality. Employee names grow with the data, so they are
    numbered in ranges instead of in a single window partition.
    """
    options = materialize(values, "filter-options")
    year = expr("IF(field = 'year', try_cast(value AS int), NULL)")
    field_window = Window.partitionBy("field").orderBy(year, "value")
    position = row_number().over(field_window).cast("bigint")
    low_cardinality_options = options.filter("field != 'employee'").withColumn(
        "position", position
    )
    employee_options = number_rows(
        options.filter("field = 'employee'"), "position", ["value"]
    )
    return low_cardinality_options.unionByName(employee_options)


def filter_options(view: DataFrame) -> DataFrame:
    """Return the options for each filter, limited to values found in at least one order."""
    return rank_filter_options(field_values(view))


def _with_age(view: DataFrame) -> DataFrame:
    null_date_sentinel = 2**31 - 1
    return view.withColumn(
        "_age", expr(f"coalesce(-unix_date(date_value), {null_date_sentinel})")
    )

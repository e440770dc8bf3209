"""Delivery trends by order date. Orders with a null date are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, month

from starmart.functions.dates import (
    SHORT_MONTH_NAMES,
    WEEKDAY_NAMES,
    is_weekend,
    month_start,
)
from starmart.operators.columns import drop_null_keys, create_small_df, union_all
from starmart.operators.ranking import sort_report, rank_report, top_n
from starmart.reports.counts import aggregate_counts

HEATMAP_MONTHS = {name.lower(): name for name in SHORT_MONTH_NAMES}
SPOT_CHECK_MONTHS = 6


def monthly_delivery_split(rows: DataFrame) -> DataFrame:
    """Count delivered and undelivered orders for each month that has orders, oldest first."""
    return sort_report(_count_by_month(rows).drop("total_orders"), "month_start")


def monthly_delivered(rows: DataFrame) -> DataFrame:
    """Count delivered orders for each month that has orders, oldest first."""
    return monthly_delivery_split(rows).drop("not_delivered")


def monthly_delivered_labeled(rows: DataFrame) -> DataFrame:
    """Count delivered orders per month, labeled like `Jan 2021` and sorted by month, then year."""
    monthly_counts = _count_by_month(rows).withColumn(
        "month_order", month("month_start")
    )
    return rank_report(monthly_counts, "month_order", "month_start").selectExpr(
        "date_format(month_start, 'MMM yyyy') AS month_label",
        "month_order",
        "delivered",
        "position",
    )


def month_year_summary(rows: DataFrame, limit: int = SPOT_CHECK_MONTHS) -> DataFrame:
    """Count delivered and total orders for the lexically first `MM/yyyy` labels, as a spot check."""
    monthly_counts = _count_by_month(rows).selectExpr(
        "date_format(month_start, 'MM/yyyy') AS month_year",
        "delivered",
        "total_orders AS n_orders",
    )
    return top_n(monthly_counts, limit, "month_year")


def weekend_split(rows: DataFrame) -> DataFrame:
    """Return one row with the counts of delivered orders placed on weekends and on weekdays."""
    return aggregate_counts(
        rows, is_weekend(rows.date_value).alias("weekend")
    ).selectExpr(
        "coalesce(sum(delivered) FILTER (WHERE weekend), 0) AS weekend_count",
        "coalesce(sum(delivered) FILTER (WHERE NOT weekend), 0) AS weekday_count",
    )


def weekday_month_heatmap(rows: DataFrame) -> DataFrame:
    """Pivot delivered order counts across all years into a fixed 7x12 weekday-by-month grid."""
    counts = aggregate_counts(
        drop_null_keys(rows, "date_value"),
        expr("weekday(date_value) AS weekday_num"),
        expr("month(date_value) AS month_num"),
    )
    weekday_schema = {"weekday_num": "int", "weekday_name": "string"}
    weekdays = create_small_df(
        rows.sparkSession, weekday_schema, enumerate(WEEKDAY_NAMES)
    )
    month_sums = (
        expr(f"sum(IF(month_num = {month_num}, delivered, 0)) AS `{column}`")
        for month_num, column in enumerate(HEATMAP_MONTHS, 1)
    )
    pivoted = (
        union_all([weekdays, counts])
        .groupBy("weekday_num")
        .agg(expr("max(weekday_name) AS weekday_name"), *month_sums)
    )
    return sort_report(pivoted, "weekday_num")


def _count_by_month(rows: DataFrame) -> DataFrame:
    dated_rows = drop_null_keys(rows, "date_value")
    return aggregate_counts(
        dated_rows, month_start(dated_rows.date_value).alias("month_start")
    )

"""Shipping performance and order backlog metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starmart.functions.dates import month_start
from starmart.operators.columns import drop_null_keys

DELAY_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

_SHIP_DELAY_EXPR = "datediff(shipped_date, order_date)"


def daily_backlog(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return daily counts of orders placed, closed and still open at end of day.

    An order closes on its ship date, but never before its order date. The running total is
    computed over daily aggregates rather than individual orders.
    """
    close_date_expr = "IF(shipped_date < order_date, order_date, shipped_date)"
    events = drop_null_keys(orders, "order_date").selectExpr(
        f"stack(2, order_date, true, {close_date_expr}, false) AS (date_value, opens)"
    )
    per_day = events.groupBy("date_value").agg(
        expr("count_if(opens) AS placed"), expr("count_if(NOT opens) AS closed")
    )
    days = dim_date.select("date_value").join(per_day, "date_value", "left").fillna(0)
    open_orders = F.sum(days.placed - days.closed).over(Window.orderBy("date_value"))
    return days.withColumn("open_orders", open_orders)


def on_time_shipping(orders: DataFrame) -> DataFrame:
    """Return order counts by on-time status and the average days to ship, per order month."""
    valid_orders = drop_null_keys(orders, "order_date")
    return valid_orders.groupBy(
        month_start(valid_orders.order_date).alias("month_start")
    ).agg(
        expr("count_if(shipped_date <= required_date) AS on_time"),
        expr("count_if(shipped_date > required_date) AS late"),
        expr(
            "count_if(shipped_date IS NOT NULL AND required_date IS NULL) AS no_deadline"
        ),
        expr("count_if(shipped_date IS NULL) AS not_shipped"),
        expr(
            f"avg({_SHIP_DELAY_EXPR}) FILTER (WHERE {_SHIP_DELAY_EXPR} >= 0) AS avg_days_to_ship"
        ),
    )


def ship_delay_quantiles(
    orders: DataFrame,
    customers: DataFrame,
    quantiles: Mapping[str, float] = DELAY_QUANTILES,
) -> DataFrame:
    """Compute quantiles of the days from order date to ship date, per customer country.

    Delays are whole days, so a per-country histogram is as compact and mergeable as a sketch
    while giving exact quantiles.
    """
    per_customer = (
        orders.selectExpr("customer_code", f"{_SHIP_DELAY_EXPR} AS delay")
        .filter("delay >= 0")
        .groupBy("customer_code", "delay")
        .count()
    )
    histogram = (
        per_customer.join(drop_null_keys(customers, "country_region"), "customer_code")
        .groupBy("country_region", "delay")
        .agg(expr("sum(count) AS n_orders"))
    )
    country_window = Window.partitionBy("country_region")
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("n_orders").over(country_window.orderBy("delay")),
            "total": F.sum("n_orders").over(country_window),
        }
    )
    return cumulative_counts.groupBy("country_region").agg(
        expr("sum(n_orders) AS n_orders"),
        *(
            expr(f"min(delay) FILTER (WHERE reached >= {quantile} * total) AS {name}")
            for name, quantile in quantiles.items()
        ),
    )

"""Twelve-month order forecasts by region.

Each forecast is the region's linear trend over past years multiplied by a seasonal index. The index
is pooled across regions because a single region's monthly counts are too noisy. Time is relative to
the first forecast month: `step` -1 is the prior month and `past_year` -1 the prior twelve months.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, try_divide

from starmart.operators.columns import drop_null_keys
from starmart.reports.counts import aggregate_counts
from starmart.storage.scratch import materialize


def forecast_monthly_orders(orders: DataFrame, first_month: date) -> DataFrame:
    """Return forecast and actual orders per region for twelve months starting at `first_month`.

    `orders` may be raw or pre-aggregated and must have `region_name` and `month_start`. The model
    is fit on earlier months only, and regions with no orders in that period get no forecast.
    """
    origin = f"DATE '{first_month.replace(day=1)}'"
    step = expr(f"CAST(months_between(month_start, {origin}) AS int) AS step")
    valid_orders = drop_null_keys(orders, "region_name", "month_start")
    counts = materialize(
        aggregate_counts(valid_orders, "region_name", step), "regional-months"
    )
    history = counts.filter("step < 0").withColumn(
        "past_year", expr("floor(step / 12)")
    )

    months = _with_seasonal_index(history)
    seasonal_indices = months.selectExpr("season AS step", "seasonal_index").distinct()
    levels = (
        history.join(_compute_year_weights(months), "past_year")
        .groupBy("region_name")
        .agg(expr("greatest(sum(total_orders * weight), 0) AS level"))
    )
    return (
        levels.withColumn("step", expr("explode(sequence(0, 11))"))
        .join(seasonal_indices, "step", "left")
        .join(counts, ["region_name", "step"], "left")
        .selectExpr(
            "region_name",
            f"add_months({origin}, step) AS month_start",
            "coalesce(total_orders, 0) AS actual_orders",
            "round(level * coalesce(seasonal_index, 1), 3) AS forecast_orders",
        )
    )


def _with_seasonal_index(history: DataFrame) -> DataFrame:
    """Return every month since the first order with its seasonal index.

    The index is the ratio of a calendar month's orders to the monthly mean for the year.
    """
    month_spine = history.selectExpr("min(step) AS first").selectExpr(
        "explode(sequence(first, -1)) AS step"
    )
    monthly_totals = history.groupBy("step").agg(expr("sum(total_orders) AS n_orders"))
    months = (
        month_spine.join(monthly_totals, "step", "left")
        .fillna(0)
        .selectExpr(
            "n_orders", "floor(step / 12) AS past_year", "pmod(step, 12) AS season"
        )
        .withColumn("year_mean", avg("n_orders").over(Window.partitionBy("past_year")))
    )
    season_window = Window.partitionBy("season")
    seasonal_index = try_divide(
        F.sum("n_orders").over(season_window), F.sum("year_mean").over(season_window)
    )
    return months.withColumn("seasonal_index", seasonal_index)


def _compute_year_weights(months: DataFrame) -> DataFrame:
    """Compute each past year's per-order contribution to the forecast year's monthly level.

    A least-squares fit is linear in the yearly totals, so it reduces to one weight per year.
    Years are weighted by order volume so that an outlier date cannot skew the trend, and partial
    years are scaled by their seasonal coverage.
    """
    years = months.groupBy("past_year").agg(
        expr("CAST(sum(n_orders) AS double) AS volume"),
        expr("sum(seasonal_index) AS coverage"),
    )
    centered = years.filter("volume > 0").selectExpr(
        "past_year",
        "coverage",
        "volume / sum(volume) OVER () AS share",
        "sum(volume * past_year) OVER () / sum(volume) OVER () AS center",
    )
    variance = "sum(share * pow(past_year - center, 2)) OVER ()"
    trend = f"coalesce(try_divide((past_year - center) * -center, {variance}), 0)"
    return centered.selectExpr(
        "past_year", f"share * (1 + {trend}) / coverage AS weight"
    )

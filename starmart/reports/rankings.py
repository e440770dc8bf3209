"""Rankings of locations, customers and employees by delivered orders.

Rows are grouped by label, null labels are excluded, and ties are broken by label.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from starmart.functions.measures import safe_percent
from starmart.operators.columns import drop_null_keys
from starmart.operators.ranking import rank_report, top_n, top_n_per_group
from starmart.reports.counts import aggregate_counts

DEFAULT_TOP_N = 10


def deliveries_by_region(rows: DataFrame) -> DataFrame:
    """Rank all sales regions that have orders."""
    return _rank_all(rows, "region_name")


def deliveries_by_territory(rows: DataFrame) -> DataFrame:
    """Rank all sales territories that have orders."""
    return _rank_all(rows, "territory_name")


def deliveries_by_country(rows: DataFrame) -> DataFrame:
    """Rank all customer countries that have orders."""
    return _rank_all(rows, "country_region")


def country_rates(rows: DataFrame) -> DataFrame:
    """Return order counts and the delivery rate for each customer country."""
    counts = _count_by_labels(rows, "country_region")
    rate = safe_percent(counts.delivered, counts.total_orders, 2)
    return counts.withColumn("delivery_rate", rate.cast("double"))


def country_stats(rows: DataFrame) -> DataFrame:
    """Return `country_rates` ranked by delivered orders."""
    return rank_report(country_rates(rows), desc("delivered"), "country_region")


def top_customers(rows: DataFrame, limit: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the company names with the most delivered orders."""
    return top_by(rows, "company", limit).drop("n_orders")


def top_employees(rows: DataFrame, limit: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the employee names with the most delivered orders."""
    return top_by(rows, "employee", limit).drop("n_orders")


def top_by(rows: DataFrame, column: str, limit: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top values of `column` by delivered orders, with delivered and total counts."""
    counts = _count_by_labels(rows, column).selectExpr(
        column, "delivered", "total_orders AS n_orders"
    )
    return top_n(counts, limit, desc("delivered"), column)


def top_customers_by_year_region(
    rows: DataFrame, limit: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the company names with the most delivered orders within each year and region."""
    group_columns = ("year", "region_name")
    counts = _count_by_labels(rows, *group_columns, "company").selectExpr(
        *group_columns, "company", "delivered"
    )
    return top_n_per_group(counts, group_columns, limit, desc("delivered"), "company")


def _rank_all(rows: DataFrame, column: str) -> DataFrame:
    counts = _count_by_labels(rows, column).selectExpr(column, "delivered")
    return rank_report(counts, desc("delivered"), column)


def _count_by_labels(rows: DataFrame, *columns: str) -> DataFrame:
    return aggregate_counts(drop_null_keys(rows, *columns), *columns)

"""Data quality checks that a staged model must pass before it is loaded.

Each check returns rows of `check_name`, `observed` (the violation count) and `passed`. Checks do
not raise, so a single run reports every failure; `enforce_checks` raises if any of them failed.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, expr

from starmart.functions.bitmaps import bitmap_agg, bitmap_bucket
from starmart.operators.columns import union_all
from starmart.operators.dedupe import count_keys
from starmart.sources.landed import Tables

log = logging.getLogger(__name__)

UNIQUE_KEYS = {
    "dim_customer": "customer_code",
    "dim_employee": "employee_code",
    "dim_order": "order_id",
}

# These count staged facts with a null in the given column. They only warn and always pass.
WARNING_CHECKS = {
    "unmapped_customer": "customer_key",
    "unmapped_employee": "employee_key",
    "unmapped_region": "source_region_id",
    "unmapped_territory": "source_territory_id",
}
_VIOLATION_CONDITIONS = {
    "flag_sum": "NOT (orders_delivered + orders_not_delivered <=> 1)",
    **{name: f"{column} IS NULL" for name, column in WARNING_CHECKS.items()},
}


class ChecksFailed(Exception):
    """Raised when a check fails. `failures` maps each failed check to its violation count."""

    def __init__(self, failures: dict[str, int]):
        details = ", ".join(
            f"{name} ({observed})" for name, observed in failures.items()
        )
        super().__init__(f"the staged model failed these checks: {details}")
        self.failures = failures


def check_date_coverage(dim_date: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Count order rows, including duplicates, whose order date is missing from `dim_date`."""
    daily_counts = order_rows.groupBy("order_date").count()
    joined = daily_counts.join(
        dim_date, daily_counts.order_date == dim_date.date_value, "left"
    )
    # Spark would push a filter or anti join below the aggregation and evaluate it for every order.
    uncovered_expr = "IF(order_date IS NOT NULL AND date_value IS NULL, count, 0)"
    return _unpivot_check_results(
        joined.selectExpr(f"coalesce(sum({uncovered_expr}), 0) AS date_coverage")
    )


def check_unique_key(dimension: DataFrame, key: str) -> DataFrame:
    """Count the values of `key` that appear in more than one row."""
    key_counts = dimension.groupBy(key).count()
    return _unpivot_check_results(
        key_counts.selectExpr(f"count_if(count > 1) AS unique_{key}")
    )


def check_facts(staged_facts: DataFrame, dim_order: DataFrame) -> DataFrame:
    """Check that every order has a fact and delivery flags sum to 1, and run `WARNING_CHECKS`.

    The facts are scanned once, using bitmaps to count distinct order ids.
    """
    bucket_counts = staged_facts.groupBy(bitmap_bucket("order_id")).agg(
        bit_count(bitmap_agg("order_id")).alias("orders_in_fact"),
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in _VIOLATION_CONDITIONS.items()
        ),
    )
    return _build_fact_check_results(bucket_counts, dim_order)


def check_keyed_facts(
    fact_orders: DataFrame, dim_order: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return the `check_facts` results as if each fact were joined to its employee's `assignments`.

    `assignments` comes from `build_employee_assignments`. Facts are pre-aggregated per employee, so
    only the counts fan out and no order-level join is needed.
    """
    group_columns = "employee_key", "orders_delivered", "orders_not_delivered"
    fact_counts = fact_orders.groupBy(
        *group_columns, expr("sign(customer_key) AS customer_key")
    ).count()
    violations = fact_counts.join(assignments, "employee_key", "left").selectExpr(
        *(
            f"IF({condition}, count, 0) AS {name}"
            for name, condition in _VIOLATION_CONDITIONS.items()
        )
    )
    order_count = count_keys(fact_orders, "order_id").selectExpr(
        "n_keys AS orders_in_fact"
    )
    return _build_fact_check_results(union_all([violations, order_count]), dim_order)


def check_dimensions(staged: Tables) -> DataFrame:
    """Run the uniqueness check for each dimension in `UNIQUE_KEYS`."""
    return union_all(
        check_unique_key(staged[name], key) for name, key in UNIQUE_KEYS.items()
    )


def check_tables(staged: Tables) -> DataFrame:
    """Run all checks except date coverage."""
    fact_results = check_facts(staged["fact_orders_staged"], staged["dim_order"])
    return check_dimensions(staged).unionByName(fact_results)


def check_model(staged: Tables, order_rows: DataFrame) -> DataFrame:
    """Run all ten checks. `order_rows` holds both sources' conformed rows before deduplication."""
    return check_date_coverage(staged["dim_date"], order_rows).unionByName(
        check_tables(staged)
    )


def enforce_checks(results: DataFrame) -> None:
    """Log every result, then raise `ChecksFailed` if any check failed."""
    failures = {}
    for name, observed, passed in results.select(
        "check_name", "observed", "passed"
    ).collect():
        level = (
            logging.ERROR
            if not passed
            else logging.WARNING if observed else logging.INFO
        )
        log.log(level, "check %s: %d", name, observed)
        if not passed:
            failures[name] = observed
    if failures:
        raise ChecksFailed(failures)


def _build_fact_check_results(
    fact_counts: DataFrame, dim_order: DataFrame
) -> DataFrame:
    counts = union_all([fact_counts, dim_order.selectExpr("count(*) AS orders")])
    return _unpivot_check_results(
        counts.selectExpr(
            "sum(orders) - coalesce(sum(orders_in_fact), 0) AS fact_completeness",
            *(f"coalesce(sum({name}), 0) AS {name}" for name in _VIOLATION_CONDITIONS),
        )
    )


def _unpivot_check_results(metrics: DataFrame) -> DataFrame:
    """Unpivot one row with a column per check into one row per check."""
    results = metrics.unpivot([], None, "check_name", "observed")
    passed = (results.observed == 0) | results.check_name.isin(*WARNING_CHECKS)
    return results.withColumn("passed", passed)

"""Track customer history as a Type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, expr, lag, lead, row_number

from starmart.model.tables import DIM_CUSTOMER
from starmart.operators.columns import union_all

_TRACKED_ATTRIBUTES = {
    name: dtype for name, dtype in DIM_CUSTOMER.schema.items() if "customer" not in name
}
CUSTOMER_HISTORY_SCHEMA = {
    "customer_code": "string",
    "version": "int",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    **_TRACKED_ATTRIBUTES,
}


def build_customer_history(customers: DataFrame, extracts: DataFrame) -> DataFrame:
    """Build customer history from the initial snapshot and later standardized extracts.

    The result follows `CUSTOMER_HISTORY_SCHEMA`. A new version starts whenever a tracked attribute
    changes, and a null validity bound is open-ended. Exact duplicates are removed first, so each
    customer has at most one row per extract.
    """
    snapshots = union_all([customers, extracts]).selectExpr(
        "customer_code",
        "extracted_at AS valid_from",
        f"struct({', '.join(_TRACKED_ATTRIBUTES)}) AS state",
    )
    customer_window = Window.partitionBy("customer_code").orderBy(
        asc_nulls_first("valid_from")
    )
    return (
        snapshots.distinct()
        .withColumn("before", lag("state").over(customer_window))
        .filter("NOT state <=> before")
        .withColumn("version", row_number().over(customer_window))
        .withColumn("valid_to", lead("valid_from").over(customer_window))
        .select("customer_code", "version", "valid_from", "valid_to", "state.*")
    )


def with_order_counts(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `n_orders` and `delivered` counts for orders placed in each version's validity period.

    Orders are treated as placed at the start of their day, and the first version also includes all
    earlier orders. Pre-aggregating by customer and day limits the rows per customer in the join.
    """
    daily_counts = orders.groupBy(
        col("customer_code").alias("code"),
        col("order_date").cast("timestamp_ntz").alias("day"),
    ).agg(expr("count(*) AS n"), expr("count(shipped_date) AS n_shipped"))
    join_condition = """code = customer_code AND day IS NOT NULL
        AND (version = 1 OR day >= valid_from) AND (valid_to IS NULL OR day < valid_to)"""
    return (
        history.join(daily_counts, expr(join_condition), "left")
        .groupBy(*history.columns)
        .agg(
            expr("nvl(sum(n), 0) AS n_orders"),
            expr("nvl(sum(n_shipped), 0) AS delivered"),
        )
    )

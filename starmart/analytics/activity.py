"""Customer activity metrics: active customer counts and heavy hitters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, hll_sketch_agg, xxhash64

from starmart.functions.dates import month_start
from starmart.operators.columns import drop_null_keys

# 2^14 registers give a standard error of 0.8% in 8 kB.
HLL_LG_CONFIG_K = 14
HEAVY_HITTER_MIN_SHARE = 0.005


def estimate_active_customers(
    orders: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K
) -> DataFrame:
    """Return order counts and approximate distinct customers per month, per year and overall.

    Orders are scanned once to build monthly HyperLogLog sketches, which are merged for the longer
    periods. Customer codes are hashed first because the sketch ignores empty strings.
    """
    valid_orders = drop_null_keys(orders, "order_date", "customer_code")
    monthly_sketches = valid_orders.groupBy(
        month_start(valid_orders.order_date).alias("month_start")
    ).agg(
        expr("count(*) AS n_orders"),
        hll_sketch_agg(xxhash64(valid_orders.customer_code), lg_config_k).alias(
            "sketch"
        ),
    )
    periods_expr = "array(date_format(month_start, 'yyyy-MM'), date_format(month_start, 'yyyy'), 'all')"
    return (
        monthly_sketches.withColumn("period", explode(expr(periods_expr)))
        .groupBy("period")
        .agg(
            expr("sum(n_orders) AS n_orders"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS active_customers"),
        )
    )


def find_heavy_hitter_customers(
    orders: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return customer codes with at least `min_share` of delivered orders, ignoring null codes.

    Counts are exact and are partially aggregated before the shuffle. The total reuses the same
    shuffle output, so orders are scanned only once.
    """
    delivered = drop_null_keys(orders, "shipped_date", "customer_code")
    counts = delivered.groupBy("customer_code").agg(
        expr("count(*) AS delivered_estimate")
    )
    total = counts.selectExpr("sum(delivered_estimate)").scalar()
    with_total = counts.withColumn("total_delivered", total)
    return with_total.filter(f"delivered_estimate >= {min_share} * total_delivered")

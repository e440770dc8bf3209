"""Training and scoring for the order non-delivery risk model."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.columns import create_small_df, union_all
from starmart.storage.scratch import materialize

# Model features, all available when the order is placed. String features are treated as
# categorical, and nulls do not contribute to the score.
FEATURES = {
    "carrier": "CAST(ship_via AS string)",
    "destination": "ship_country",
    "placed_on": "CAST(weekday(order_date) AS string)",
    "weeks_allowed": "CAST(datediff(required_date, order_date) DIV 7 AS string)",
    "freight_unknown": "CAST(freight IS NULL AS string)",
    "freight_scale": "rint(2 * log1p(abs(freight))) / 2",
}

NUM_HASHED_FEATURES = 2**14

# Total L2 penalty, not per order: it regularizes rare categories and weakens as the data grows.
L2_PENALTY = 10.0


def train_risk_model(db_orders: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts non-delivery.

    All features are discrete, so orders are pre-aggregated by features and label. Fitting on these
    weighted rows gives the same model, but each iteration scans a table that barely grows with
    order volume. One null-feature dummy row per class keeps the fit well-defined on any input.
    """
    labeled_counts = (
        _with_features(db_orders).groupBy(*FEATURES, "not_delivered").count()
    )
    dummy_schema = {"not_delivered": "int", "count": "bigint"}
    dummy_rows = create_small_df(db_orders.sparkSession, dummy_schema, [(0, 1), (1, 1)])
    training_data = materialize(union_all([labeled_counts, dummy_rows]), "risk-cases")
    n_orders = training_data.selectExpr("sum(count)").first()[0]
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        labelCol="not_delivered",
        weightCol="count",
        regParam=L2_PENALTY / n_orders,
        standardization=False,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(training_data)


def score_orders(model: PipelineModel, db_orders: DataFrame) -> DataFrame:
    """Return each order's predicted `risk` and its current `not_delivered` label.

    Scores are rounded to six decimals, as further digits depend on training task completion order.
    """
    scored = model.transform(_with_features(db_orders))
    risk = F.round(vector_to_array(scored.probability)[1], 6)
    return scored.select("order_id", "not_delivered", risk.alias("risk"))


def undelivered_risk(db_orders: DataFrame, cutoff: date) -> DataFrame:
    """Train on orders placed before `cutoff` and score those placed on or after it."""
    model = train_risk_model(db_orders.filter(f"order_date < TIMESTAMP_NTZ '{cutoff}'"))
    return score_orders(
        model, db_orders.filter(f"order_date >= TIMESTAMP_NTZ '{cutoff}'")
    )


def _with_features(db_orders: DataFrame) -> DataFrame:
    return db_orders.selectExpr(
        "order_id",
        "int(shipped_date IS NULL) AS not_delivered",
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )

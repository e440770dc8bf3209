"""Monthly delivery counts, updated incrementally from a stream of order updates."""

from pyspark.sql import DataFrame

from starmart.functions.dates import month_start
from starmart.model.updates import current_orders
from starmart.operators.pruning import KeySet
from starmart.reports.counts import with_view_columns, aggregate_counts
from starmart.session import run_concurrently
from starmart.storage.location import Location
from starmart.storage.scratch import materialized
from starmart.streaming.job import StreamingJob
from starmart.streaming.state import StateTable

_ORDER_STATE_SCHEMA = {
    "order_id": "bigint",
    "extracted_at": "timestamp_ntz",
    "month_start": "date",
    "delivered_flag": "int",
    "not_delivered_flag": "int",
}
_MONTHLY_COUNTS_SCHEMA = {
    "month_start": "date",
    "total_orders": "bigint",
    "delivered": "bigint",
    "not_delivered": "bigint",
}


class MonthlyDeliveryStream(StreamingJob):
    """Counts each order in a stream of `db_order_updates` rows once, using its latest version.

    A newer version retracts the previous version's counts, even if they fall in another month.
    """

    def __init__(self, folder: Location):
        super().__init__(folder)
        self._orders = StateTable(folder / "orders", _ORDER_STATE_SCHEMA, "order_id")
        self._months = StateTable(
            folder / "months", _MONTHLY_COUNTS_SCHEMA, "month_start"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming_orders = with_view_columns(current_orders(batch))
        previous_state = self._orders.read(
            before=batch_id, keys=KeySet(batch, "order_id")
        )
        upserts = (
            incoming_orders.withColumn(
                "month_start", month_start(incoming_orders.order_date)
            )
            .join(
                previous_state.selectExpr("order_id", "struct(*) AS replaced"),
                "order_id",
                "left",
            )
            .filter("replaced IS NULL OR extracted_at > replaced.extracted_at")
            .selectExpr(*_ORDER_STATE_SCHEMA, "replaced")
        )
        with materialized(upserts, "newer-orders") as changes:
            run_concurrently(
                batch.sparkSession,
                lambda: self._orders.write(batch_id, changes),
                lambda: self._months.write(batch_id, self._recount(changes, batch_id)),
            )

    def result(self) -> DataFrame:
        return self._months.read().filter("total_orders > 0").drop("total_orders")

    def _recount(self, changes: DataFrame, batch_id: int) -> DataFrame:
        additions = changes.selectExpr(
            "month_start", "1", "delivered_flag", "not_delivered_flag"
        )
        retractions = changes.selectExpr("replaced.*").selectExpr(
            "month_start", "-1", "-delivered_flag", "-not_delivered_flag"
        )
        combined_counts = (
            self._months.read(before=batch_id).union(additions).union(retractions)
        )
        return aggregate_counts(
            combined_counts.filter("month_start IS NOT NULL"), "month_start"
        )

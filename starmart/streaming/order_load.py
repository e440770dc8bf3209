"""Streaming load of new orders and their facts from database extracts.

As in the batch load, existing orders are immutable and a new order keeps its earliest version.
That version may arrive last, so streamed orders go to a warehouse staging area that supports
upserts, with each order and its fact in one row. They are immediately visible to all warehouse
readers, and are assigned a `fact_key` when the next batch load promotes them.
"""

from pyspark.sql import DataFrame

from starmart.model.facts import build_employee_keys, with_fact_columns
from starmart.model.orders import standardize_db_orders
from starmart.model.tables import DIM_ORDER
from starmart.model.updates import earliest_versions
from starmart.operators.dedupe import filter_new_rows
from starmart.operators.pruning import KeySet
from starmart.storage.scratch import materialize
from starmart.streaming.job import StreamingJob
from starmart.warehouse.store import UNKEYED_FACT_SCHEMA, Warehouse


class OrderLoadStream(StreamingJob):
    """Loads orders not yet in the warehouse from a stream of `db_order_updates` rows."""

    def __init__(self, warehouse: Warehouse, assignments: DataFrame):
        super().__init__(warehouse.stream_area)
        self._warehouse = warehouse
        self._assignments = assignments
        self._orders = warehouse.streamed_orders
        self._employees_by_run: dict[int, DataFrame] = {}

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        read_table = self._warehouse.read
        batch_keys = KeySet(batch, "order_id")
        versions = standardize_db_orders(batch, "extracted_at")
        existing_orders = batch_keys.rows_of(read_table(DIM_ORDER.name))
        previous_state = self._orders.read(before=batch_id, keys=batch_keys)
        upserts = (
            filter_new_rows(
                earliest_versions(versions, "order_id"), existing_orders, ["order_id"]
            )
            .join(
                previous_state.selectExpr("order_id", "extracted_at AS known_at"),
                "order_id",
                "left",
            )
            .filter("known_at IS NULL OR extracted_at < known_at")
        )
        orders_with_facts = with_fact_columns(
            upserts, read_table("dim_customer"), self._employees(), versions
        )
        self._orders.write(batch_id, orders_with_facts)

    def result(self) -> DataFrame:
        """Return each streamed order's fact row, with the `extracted_at` of the retained version."""
        return self._orders.read().selectExpr(*UNKEYED_FACT_SCHEMA, "extracted_at")

    def _employees(self) -> DataFrame:
        """Return the cached employee keys, rebuilding them only if a load changed their dimensions."""
        table_names = "dim_employee", "dim_territory"
        latest_run = max(
            run for name in table_names for run in self._warehouse.runs_in(name)
        )
        if latest_run not in self._employees_by_run:
            employees, territories = map(self._warehouse.read, table_names)
            employee_keys = build_employee_keys(
                employees, self._assignments, territories
            )
            self._employees_by_run = {
                latest_run: materialize(employee_keys, "employee-keys")
            }
        return self._employees_by_run[latest_run]

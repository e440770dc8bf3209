"""Streaming ingestion of order workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from starmart.operators.pruning import KeySet
from starmart.session import run_concurrently
from starmart.sources.schemas import SHEET_POSITION
from starmart.sources.workbooks import (
    LAYOUTS,
    decode_workbooks,
    get_unreadable_workbooks,
    parse_workbook_rows,
)
from starmart.storage.location import Location
from starmart.storage.scratch import materialized
from starmart.streaming.job import StreamingJob
from starmart.streaming.state import StateTable

_ORDER_ROW_SCHEMA = {
    **{name: dtype for name, (dtype, *_) in LAYOUTS["orders"].items()},
    **SHEET_POSITION,
}
_ORDERS_SCHEMA = {**_ORDER_ROW_SCHEMA, "n_rows": "bigint"}
_UNREADABLE_SCHEMA = {"file_name": "string", "error": "string"}


class WorkbookIntakeStream(StreamingJob):
    """Deduplicates a stream of `workbook_files` rows to one row per order.

    The row with the lowest file name and row number is kept, even if its file arrives last.
    `n_rows` is the order's row count before deduplication.
    """

    def __init__(self, folder: Location):
        super().__init__(folder)
        self._orders = StateTable(folder / "orders", _ORDERS_SCHEMA, "order_id")
        self._unreadable = StateTable(
            folder / "unreadable", _UNREADABLE_SCHEMA, "file_name"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialized(
            decode_workbooks(batch_df, ["orders"]), "workbook-cells"
        ) as decoded:
            run_concurrently(
                batch_df.sparkSession,
                lambda: self._orders.write(batch_id, self._contest(decoded, batch_id)),
                lambda: self._unreadable.write(
                    batch_id, get_unreadable_workbooks(decoded)
                ),
            )

    def result(self) -> DataFrame:
        return self._orders.read()

    def unreadable(self) -> DataFrame:
        """Return the file name and error message of each skipped order workbook."""
        return self._unreadable.read()

    def _contest(self, decoded: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate the batch together with the existing state, keeping each order's first row."""
        incoming = parse_workbook_rows(decoded, "orders").filter("order_id IS NOT NULL")
        existing = self._orders.read(before=batch_id, keys=KeySet(incoming, "order_id"))
        first_row_expr = f"min_by(struct({', '.join(_ORDER_ROW_SCHEMA)}), struct({', '.join(SHEET_POSITION)}))"
        return (
            existing.unionByName(incoming.withColumn("n_rows", lit(1)))
            .groupBy("order_id")
            .agg(expr(f"{first_row_expr} AS winner"), expr("sum(n_rows) AS n_rows"))
            .selectExpr("winner.*", "n_rows")
        )

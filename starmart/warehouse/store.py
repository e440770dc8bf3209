"""Warehouse storage as plain Parquet tables, loaded with the write-audit-publish pattern.

    <root>/<table>/load_run=<n>/    rows added by load n, or a full snapshot if marked `_WHOLE`
    <root>/_loads/<n>/<table>/      rows staged by load n but not yet published
    <root>/_loads/<n>/_OPEN         renamed to `_APPROVED` by load n, or `_SUPERSEDED` by the next
    <root>/_streamed/               orders added by a stream since the last load
    <root>/_reports/<n>/            reports of run n

A load interrupted before approval leaves all tables unchanged. One interrupted after approval is
completed by the next load, using the approved rows and keys. When loads run concurrently, only the
most recently started one can commit.
"""

import logging

from pyspark.sql import DataFrame

from starmart.model.calendar import with_date_attributes
from starmart.model.tables import DIM_DATE, DIM_ORDER, FACT_ORDERS, TABLES
from starmart.operators.columns import (
    Schema,
    conform_to_schema,
    to_ddl,
    create_small_df,
)
from starmart.operators.dedupe import filter_new_rows
from starmart.operators.merge import INSERTED, UNCHANGED
from starmart.operators.numbering import number_rows
from starmart.operators.pruning import KeySet
from starmart.session import map_concurrently
from starmart.storage.location import Location
from starmart.streaming.state import StateTable

log = logging.getLogger(__name__)

UNKEYED_FACT_SCHEMA = {
    name: dtype for name, dtype in FACT_ORDERS.schema.items() if name != "fact_key"
}
FULL_SNAPSHOT_MARKER = "_WHOLE"

# Table creation counts as load 0, which writes an empty file so readers can infer the schema.
_INITIAL_PARTITION = "load_run=0"
_ORDER_WITH_FACT_SCHEMA = {
    **DIM_ORDER.schema,
    **UNKEYED_FACT_SCHEMA,
    "extracted_at": "timestamp_ntz",
}


class StaleLoad(Exception):
    """A newer load has started and may have assigned the same keys. Nothing was committed."""


class Warehouse:
    """The eight tables of `model.tables`, stored under one root folder."""

    def __init__(self, root: Location):
        self.root = root
        self.spark = root.spark
        self.stream_area = root / "_streamed"
        orders_location = self.stream_area / "orders"
        self.streamed_orders = StateTable(
            orders_location, _ORDER_WITH_FACT_SCHEMA, "order_id"
        )

    def create(self) -> None:
        """Create each missing table with its schema and no rows."""

        def create_table(name: str) -> None:
            if not (self.root / name).exists():
                empty_df = create_small_df(self.spark, TABLES[name].schema)
                empty_df.write.parquet((self.root / name / _INITIAL_PARTITION).path)

        map_concurrently(self.spark, create_table, TABLES)

    def read(self, name: str, with_load_run: bool = False) -> DataFrame:
        """Read a table's batch-loaded rows. Rows published after this call are not included."""
        df = self._read(name, TABLES[name].schema)
        return df if with_load_run else df.drop("load_run")

    def read_outcomes(self, name: str, latest_run: int) -> DataFrame:
        """Read a table with each row's `outcome` from the latest load or sync."""
        df = self._read(name, {**TABLES[name].schema, "outcome": "string"})
        outcome_expr = f"IF(load_run = {latest_run:d}, coalesce(outcome, '{INSERTED}'), '{UNCHANGED}')"
        return df.selectExpr(*TABLES[name].columns, f"{outcome_expr} AS outcome")

    def runs_in(self, name: str) -> list[int]:
        """Return the runs that make up a table: its latest full snapshot and all later loads."""
        table_dir, runs = self.root / name, []
        partitions = (folder.partition("=") for folder in table_dir.names())
        for run in sorted(
            (int(value) for key, _, value in partitions if key == "load_run"),
            reverse=True,
        ):
            runs.append(run)
            if (table_dir / f"load_run={run}" / FULL_SNAPSHOT_MARKER).exists():
                break
        if not runs:
            raise FileNotFoundError(f"there is no table {table_dir}")
        return runs

    def loaded_tables(self) -> dict[str, DataFrame]:
        """Read all tables without streamed rows, listing child tables first to avoid orphan rows."""
        return {name: self.read(name) for name in reversed(TABLES)}

    def waiting_orders(self) -> DataFrame | None:
        """Return the streamed orders, with their facts, that are still pending a batch load."""
        return self._waiting(self.read(FACT_ORDERS.name))

    def snapshot(self, provisional_keys: bool = False) -> dict[str, DataFrame]:
        """Return all tables, including pending streamed orders and their facts and dates.

        Pending facts have a null `fact_key`. With `provisional_keys` they continue the key
        sequence, as audits require; the next load may assign different keys.
        """
        tables = self.loaded_tables()
        if (pending := self._waiting(tables[FACT_ORDERS.name])) is None:
            return tables
        if provisional_keys:
            max_key = (
                tables[FACT_ORDERS.name].selectExpr("max(fact_key)").first()[0] or 0
            )
            pending = number_rows(pending, "fact_key", ["order_id"], start=max_key + 1)
        dates = with_date_attributes(
            pending.selectExpr("order_date AS date_value").distinct()
        )
        new_rows = {
            DIM_DATE: filter_new_rows(
                dates, tables[DIM_DATE.name], DIM_DATE.natural_key
            ),
            DIM_ORDER: self._waiting(tables[DIM_ORDER.name]),
            FACT_ORDERS: pending,
        }
        for table, df in new_rows.items():
            tables[table.name] = tables[table.name].union(
                conform_to_schema(df, table.schema)
            )
        return tables

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL on a snapshot, registering each table as a temporary view of that name."""
        for name, df in self.snapshot().items():
            df.createOrReplaceTempView(name)
        return self.spark.sql(query)

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each table in a snapshot."""
        tables = self.snapshot()
        return map_concurrently(self.spark, lambda name: tables[name].count(), TABLES)

    def is_empty(self, name: str) -> bool:
        """Return True if no load has added rows to the table."""
        return set((self.root / name).names()) <= {_INITIAL_PARTITION}

    def begin_load(self) -> int:
        """Recover the previous load if it was interrupted, then start a run and return its number."""
        self.create()
        previous_run = max(map(int, (self.root / "_loads").names()), default=0)
        self._close(previous_run, "_SUPERSEDED")
        if (self.staging(previous_run) / "_APPROVED").exists():
            self._publish(previous_run)
        for marker in ("_STARTED", "_OPEN"):
            (self.staging(previous_run + 1) / marker).create_marker()
        return previous_run + 1

    def staging(self, run: int) -> Location:
        """Return a load's staging folder, which has one subfolder per table."""
        return self.root.compact() / "_loads" / str(run)

    def report_folder(self, run: int) -> Location:
        """Return a run's report folder, which is retained whether or not the run commits."""
        return self.root / "_reports" / str(run)

    def commit_load(self, run: int) -> None:
        """Approve a load and publish its staged data, parent tables first."""
        if not self._close(run, "_APPROVED"):
            raise StaleLoad(
                f"load {run} cannot commit, because another load has begun since"
            )
        self._publish(run)

    def publish_table(self, run: int, name: str) -> None:
        """Move one staged table into place, resuming a partial move if necessary."""
        staged = self.staging(run) / name
        target = self.root / name / f"load_run={run}"
        if not target.exists():
            staged.move_to(target)
            return
        # Object stores move a folder file by file, so the move is not atomic.
        log.warning("completing %s of the interrupted load %d", name, run)
        for file_name in sorted(
            set(staged.names()) - set(target.names()), reverse=True
        ):
            (staged / file_name).move_to(target / file_name)

    def _read(self, name: str, schema: Schema) -> DataFrame:
        partition_paths = [
            (self.root / name / f"load_run={run}").path for run in self.runs_in(name)
        ]
        reader = self.spark.read.schema(to_ddl({**schema, "load_run": "int"}))
        return reader.option("basePath", (self.root / name).path).parquet(
            *partition_paths
        )

    def _close(self, run: int, status: str) -> bool:
        """Set an open load's final status. The marker can be renamed only once, so one writer wins."""
        marker = self.staging(run) / "_OPEN"
        if not marker.exists():
            return False
        marker.move_to(self.staging(run) / status)
        return True

    def _waiting(self, existing: DataFrame) -> DataFrame | None:
        if not self.stream_area.exists():
            return None
        streamed = self.streamed_orders.read()
        return filter_new_rows(
            streamed, KeySet(streamed, "order_id").rows_of(existing), ["order_id"]
        )

    def _publish(self, run: int) -> None:
        staged_names = self.staging(run).names()
        for name in TABLES:
            if name in staged_names:
                self.publish_table(run, name)

"""State tables for streaming jobs, with one committed version per micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from starmart.operators.columns import (
    Schema,
    conform_to_schema,
    to_ddl,
    create_small_df,
)
from starmart.operators.dedupe import deduplicate_by_key
from starmart.operators.pruning import KeySet
from starmart.storage.location import Location
from starmart.storage.versions import VersionedFolder

COMPACTION_INTERVAL = 32


class StateTable:
    """A merge-on-read table with one row per key, where each batch writes only its changed rows.

    Reads return the latest row per key. Every `rewrite_every` batches, the table is compacted into
    a full snapshot, which bounds the number of versions to read. Write cost therefore scales with
    batch size rather than table size, which may be far too large for a state store. Each version
    is sorted by key, so a batch scans only the key ranges it touches.
    """

    def __init__(
        self,
        root: Location,
        schema: Schema,
        key: str,
        rewrite_every: int = COMPACTION_INTERVAL,
    ):
        self.schema = schema
        self.key = key
        self.rewrite_every = rewrite_every
        self._folder = VersionedFolder(root)
        self._stored_schema = {**schema, "_batch_id": "bigint"}

    def read(self, before: int | None = None, keys: KeySet | None = None) -> DataFrame:
        """Read the current state, or the state prior to batch `before`. `keys` prunes the scan."""
        df = self._history(before)
        if keys is not None:
            df = keys.rows_of(df)
        return self._newest(df).selectExpr(*self.schema)

    def write(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert a batch's changed rows, unless the batch is already committed."""
        if batch_id in self._folder.versions():
            return
        versioned_changes = changes.withColumn("_batch_id", lit(batch_id))
        df = conform_to_schema(versioned_changes, self._stored_schema)
        should_compact = batch_id % self.rewrite_every == 0
        if should_compact and batch_id:
            df = self._newest(self._history(batch_id).unionByName(df))
        with self._folder.new_version(batch_id) as version_folder:
            df.orderBy(self.key).write.parquet(version_folder.path)
        if should_compact:
            # Retain the versions that were just compacted, as readers may still be using them.
            self._folder.expire(below=batch_id - self.rewrite_every)

    def _history(self, before: int | None) -> DataFrame:
        """Read the last full snapshot and all subsequent changes."""
        spark = self._folder.root.spark
        versions = self._folder.versions()
        batch_ids = [
            batch_id for batch_id in versions if before is None or batch_id < before
        ]
        if not batch_ids:
            return create_small_df(spark, self._stored_schema).limit(0)
        last_snapshot_id = max(batch_ids) - max(batch_ids) % self.rewrite_every
        paths = [
            versions[batch_id].path
            for batch_id in batch_ids
            if batch_id >= last_snapshot_id
        ]
        return spark.read.schema(to_ddl(self._stored_schema)).parquet(*paths)

    def _newest(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, self.key, desc("_batch_id"))

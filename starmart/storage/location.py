"""Path abstraction for any file system that Spark can access."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.columns import Schema, to_ddl

# Parquet v2 uses delta encoding, which stores ascending keys compactly.
_COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}


@dataclass(frozen=True)
class Location:
    """A file or folder on HDFS, an object store or a mounted disk."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str
    is_compact: bool = field(default=False, repr=False, compare=False)

    def __truediv__(self, name: str) -> Location:
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    def compact(self) -> Location:
        """Return a copy that writes smaller files at or under this path, at a slight CPU cost."""
        return replace(self, is_compact=True)

    def read(self, schema: Schema | None = None) -> DataFrame:
        """Read the Parquet table at this path. Columns in `schema` but not in the files are null."""
        reader = self.spark.read
        return (reader.schema(to_ddl(schema)) if schema else reader).parquet(self.path)

    def write(self, df: DataFrame) -> DataFrame:
        """Write `df` as a new Parquet table and read it back, truncating its lineage."""
        df.write.options(**(_COMPACT_PARQUET if self.is_compact else {})).parquet(
            self.path
        )
        return self.spark.read.schema(df.schema).parquet(self.path)

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith("."))

    def create_marker(self) -> None:
        """Create an empty marker file at this path, failing if it already exists."""
        file_system, path = self._resolve()
        file_system.create(path, False).close()

    def move_to(self, target: Location) -> None:
        """Move this file or folder to `target`, whose parent folder must exist."""
        file_system, path = self._resolve()
        if not file_system.rename(path, target._resolve()[1]):
            raise OSError(f"could not move {self} to {target}")

    def discard(self) -> None:
        """Recursively delete this path. Only use this on paths created by the current job."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def _resolve(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

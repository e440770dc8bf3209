"""Source tables stored in a folder as `<name>.parquet`."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from starmart.operators.columns import add_missing_columns, to_ddl
from starmart.sources.schemas import ALTERNATE_COLUMNS, OPTIONAL_ID_COLUMNS, SCHEMAS
from starmart.storage.location import Location
from starmart.storage.versions import VersionedFolder, get_table_location

Tables = Mapping[str, DataFrame]
"""Any mapping of table name to DataFrame: a dict, `LandedTables`, or a `ChainMap` of both."""


class LandedTables(Mapping[str, DataFrame]):
    """The source tables in a folder, loaded lazily with their declared schemas.

    A missing table raises an error on access. Missing columns are read as null, except for a
    missing customer id column, which is omitted. If the folder is a landing area written by the
    extract job, the latest extract is read, including any extra database columns.
    """

    def __init__(self, spark: SparkSession, folder: str):
        landing = VersionedFolder(Location(spark, folder))
        self._is_extract = bool(landing.versions())
        self.folder = landing.current() if self._is_extract else landing.root
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if (
                self._is_extract
                or name in OPTIONAL_ID_COLUMNS
                or name in ALTERNATE_COLUMNS
            ):
                self._opened[name] = conform_to_source_schema(
                    self.as_stored(name), name
                )
            else:
                self._opened[name] = get_table_location(self.folder, name).read(
                    SCHEMAS[name]
                )
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in SCHEMAS and get_table_location(self.folder, name).exists()

    def __iter__(self) -> Iterator[str]:
        return (name for name in SCHEMAS if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def as_stored(self, name: str) -> DataFrame:
        """Read a table using the schema of its files instead of the declared schema."""
        return get_table_location(self.folder, name).read()

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that picks up new files as they arrive."""
        reader = create_file_stream_reader(
            self.folder.spark, to_ddl(SCHEMAS[name]), files_per_batch
        )
        # Spark only streams from directories and globs. Using a glob also supports a single file.
        return reader.parquet(get_table_location(self.folder, f"{{{name}}}").path)


def conform_to_source_schema(df: DataFrame, name: str) -> DataFrame:
    """Conform `df` to the declared schema of source table `name`, keeping any extra columns.

    Columns are cast to their declared types, except for decimals, to avoid losing precision.
    """
    schema = dict(SCHEMAS[name])
    if name in OPTIONAL_ID_COLUMNS and OPTIONAL_ID_COLUMNS[name] not in df.columns:
        del schema[OPTIONAL_ID_COLUMNS[name]]
    casts = {
        column: df[column].cast(schema[column])
        for column, data_type in df.dtypes
        if schema.get(column, data_type) != data_type
        and not schema[column].startswith("decimal")
    }
    return add_missing_columns(df.withColumns(casts), schema)


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader that processes every file regardless of age.

    By default, Spark silently skips files with a timestamp more than a week older than the newest
    file, which is common for late-arriving files.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )

"""Helpers for building small DataFrames and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.operators.columns import to_ddl

ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(19,4)": pa.decimal128(19, 4),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Missing columns are null; dates may be strings."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.table(
        {
            name: pa.array([record.get(name) for record in records]).cast(
                ARROW_TYPES[data_type]
            )
            for name, data_type in schema.items()
        }
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def rows_of(df, *columns):
    """Collect rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_multiset(df, *columns):
    """Collect rows into a Counter of tuples for order-independent comparison."""
    return Counter(rows_of(df, *columns))


def evaluate(spark, expression, values, data_type="string"):
    """Apply `expression` to a column of `values` and collect the results."""
    df = make_df(spark, {"value": data_type}, [(value,) for value in values])
    return [row[0] for row in df.select(expression("value")).collect()]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(source_dir):
    """Open a DuckDB connection with a view for each Parquet table in `source_dir`."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_equals_sql(actual_df, statement, source_dir):
    """Assert that the DataFrame's schema and rows match the result of `statement` in DuckDB."""
    expected_table = pa.table(connect_duckdb(source_dir).sql(statement))
    expected_schema = from_arrow_schema(
        expected_table.schema, prefer_timestamp_ntz=True
    )
    assert actual_df.schema.simpleString() == expected_schema.simpleString()
    actual = collect_multiset(actual_df)
    expected = Counter(tuple(row.values()) for row in expected_table.to_pylist())
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])

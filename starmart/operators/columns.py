"""Helpers for aligning DataFrame columns and schemas."""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit

Schema = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def create_small_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame of labels or counts that can be read without a Python worker."""
    records_json = json.dumps([dict(zip(schema, row)) for row in rows], default=str)
    parsed_records = from_json(lit(records_json), f"array<struct<{to_ddl(schema)}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed_records))


def normalize_column_names(
    df: DataFrame,
    names: Iterable[str],
    aliases: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Rename columns to the given names, ignoring case, spaces and punctuation.

    `Order ID` and `OrderID` both become `order_id`. If no column matches a name, its first matching
    alias in `aliases` is used. All other columns are left unchanged.
    """
    column_lookup = {_normalize_name(column): column for column in reversed(df.columns)}
    renames = {}
    for name in names:
        candidates = map(_normalize_name, (name, *(aliases or {}).get(name, ())))
        matched_column = next(
            (column_lookup[key] for key in candidates if key in column_lookup), None
        )
        if matched_column is not None:
            renames[matched_column] = name
    return df.toDF(*(renames.get(column, column) for column in df.columns))


def add_missing_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Add any `schema` columns missing from `df` as typed nulls."""
    existing_columns = set(df.columns)
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in schema.items()
        if name not in existing_columns
    }
    return df.withColumns(missing) if missing else df


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select, order and cast columns to match `schema`, filling missing columns with nulls."""
    casts = (f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    return add_missing_columns(df, schema).selectExpr(*casts)


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select `columns` in the given order, skipping any that do not exist."""
    existing_columns = set(df.columns)
    return df.selectExpr(*(f"`{name}`" for name in columns if name in existing_columns))


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with any null key. Unlike `dropna`, this filter is pushed down to the file scan."""
    return df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def differing_columns(
    left_alias: str, right_alias: str, columns: Iterable[str]
) -> Column:
    """Return the comma-separated names of columns that differ between two aliased DataFrames."""
    diff_exprs = (
        f"IF({left_alias}.{name} <=> {right_alias}.{name}, NULL, '{name}')"
        for name in columns
    )
    return expr(f"concat_ws(',', {', '.join(diff_exprs)})")


def _normalize_name(name: str) -> str:
    return re.sub(r"[\W_]", "", name).lower()

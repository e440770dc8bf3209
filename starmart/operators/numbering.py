"""Gapless row numbering for tables that are too large to sort in one task."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, from_json, lit, row_number, struct
from pyspark.sql.types import ArrayType

from starmart.operators.columns import drop_null_keys
from starmart.operators.dedupe import count_keys
from starmart.operators.sizing import repartition_by_size, get_target_partition_count

MIN_RANGE_ROWS = 25_000
SAMPLES_PER_RANGE = 64
MAX_SAMPLES = 250_000
COPIES_PER_TASK = 100_000


def number_rows(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[str],
    start: int = 1,
    measure_on: DataFrame | None = None,
    min_range_rows: int = MIN_RANGE_ROWS,
) -> DataFrame:
    """Add `output_column`, numbering rows from `start` in ascending order of `order_by`.

    Rows are range-partitioned by sort key into ranges of roughly equal size. Each range is numbered
    in its own task and offset by the number of preceding rows, and the output is sorted. Bounds and
    offsets are computed eagerly, in two passes over the key columns, and embedded in the plan as
    literals. A retried task therefore produces the same numbers regardless of input partitioning.
    `df` must be deterministic across reads, which holds for files but not for a live database.

    If `df` is expensive to compute, pass a cheaper table with exactly the same sort keys as
    `measure_on`, such as the same rows before their joins.

    Rows with equal keys get consecutive numbers and share a task. If there can be very many,
    disambiguate them with `number_copies`.
    """
    keys_df = df if measure_on is None else measure_on
    bounds = _compute_range_bounds(keys_df, order_by, min_range_rows)
    range_counts = (
        _with_range(keys_df, order_by, bounds).groupBy("_range").count()
        if bounds
        else None
    )
    return _numbered(df, output_column, order_by, bounds, range_counts, start)


def number_by_id(
    df: DataFrame, output_column: str, id_column: str, raw_df: DataFrame
) -> DataFrame:
    """Like `number_rows`, where `df` is `raw_df` deduplicated to one row per non-null integer id.

    Ranges are computed from `raw_df`, which avoids two extra runs of the deduplication shuffle.
    """
    order_by = [id_column]
    ids = drop_null_keys(raw_df, id_column)
    bounds = _compute_range_bounds(ids, order_by, MIN_RANGE_ROWS)
    range_counts = (
        count_keys(_with_range(ids, order_by, bounds), id_column, "_range")
        if bounds
        else None
    )
    return _numbered(df, output_column, order_by, bounds, range_counts, start=1)


def number_copies(
    df: DataFrame, output_column: str, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Add `output_column`, numbering the exact duplicates of each row from 1.

    Duplicates are counted before the shuffle and exploded again in chunks, so no single task has
    to handle all copies of a row.
    """
    columns = df.columns
    chunks = (
        df.groupBy(*columns)
        .agg(expr("count(*) AS _copies"))
        .withColumn("_first", expr(f"explode(sequence(1, _copies, {copies_per_task}))"))
    )
    chunk_end = f"least(_first + {copies_per_task - 1}, _copies)"
    copy_number = expr(f"explode(sequence(_first, {chunk_end})) AS `{output_column}`")
    return repartition_by_size(chunks, *columns, "_first").select(*columns, copy_number)


def _compute_range_bounds(
    df: DataFrame, order_by: Sequence[str], min_range_rows: int
) -> list[str]:
    """Return the lower bound of every range except the first, as JSON-encoded sort keys.

    Rows are hashed into a fixed number of buckets, and the key with the lowest hash is taken from
    each. This gives a uniform sample of bounded size without knowing the row count.
    """
    n_partitions = get_target_partition_count(df.sparkSession)
    n_buckets = min(n_partitions * SAMPLES_PER_RANGE, MAX_SAMPLES)
    key_sql = ", ".join(f"`{column}`" for column in order_by)
    sample_exprs = (
        expr(f"min_by(`{column}`, _hash) AS `{column}`") for column in order_by
    )
    sample = (
        df.withColumn("_hash", expr(f"xxhash64({key_sql})"))
        .groupBy(expr(f"pmod(_hash, {n_buckets})"))
        .agg(expr("count(*) AS _rows"), *sample_exprs)
        .orderBy(*order_by)
        .limit(n_buckets)
        .selectExpr(f"to_json(struct({key_sql})) AS sort_key", "_rows AS n_rows")
        .collect()
    )
    n_rows = sum(bucket.n_rows for bucket in sample)
    n_ranges = min(n_partitions, len(sample), math.ceil(n_rows / min_range_rows))
    return [
        sample[index * len(sample) // n_ranges].sort_key for index in range(1, n_ranges)
    ]


def _numbered(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[str],
    bounds: list[str],
    range_counts: DataFrame | None,
    start: int,
) -> DataFrame:
    """Number rows across ranges. The last column of `range_counts` is the count per `_range`."""
    count_by_range = (
        {}
        if range_counts is None
        else {row["_range"]: row[-1] for row in range_counts.collect()}
    )
    offsets = accumulate(
        (count_by_range.get(index, 0) for index in range(len(bounds))),
        initial=start - 1,
    )
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
    local_row_number = row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return (
        _with_range(df, order_by, bounds)
        .repartitionById(len(bounds) + 1, "_range")
        .withColumn(output_column, offset + local_row_number)
        .drop("_range")
    )


def _with_range(df: DataFrame, order_by: Sequence[str], bounds: list[str]) -> DataFrame:
    """Add `_range`, the number of bounds at or below the row's key, using binary search."""
    if not bounds:
        return df.withColumn("_range", lit(0))
    bounds_type = ArrayType(df.select(*order_by).schema)
    ranged_df = df.withColumns(
        {
            "_range": lit(0),
            "_key": struct(*order_by),
            "_bounds": from_json(lit(f"[{','.join(bounds)}]"), bounds_type),
        }
    )
    for bit in reversed(range(len(bounds).bit_length())):
        step = 1 << bit
        increment = f"IF(get(_bounds, _range + {step - 1}) <= _key, {step}, 0)"
        ranged_df = ranged_df.withColumn("_range", expr(f"_range + {increment}"))
    return ranged_df.drop("_key", "_bounds")

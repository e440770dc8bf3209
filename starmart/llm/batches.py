"""Helpers for applying numpy functions to a DataFrame in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.arrays import mark_group_starts, lengths_to_offsets
from starmart.operators.columns import Schema, to_ddl

SLICE_SIZE = 2**20


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_bytes(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(quoted_col(name), lit("")).cast("binary")


def map_texts(
    docs: DataFrame,
    func: Callable[[list[bytes]], Sequence],
    added_schema: Schema,
    keep: Sequence[str] = ("doc_id",),
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply `map_column` to the document texts, passing them to `func` as a list of UTF-8 bytes."""
    return map_column(
        docs,
        text_bytes(),
        lambda texts: func(texts.to_pylist()),
        added_schema,
        keep,
        slice_size,
    )


def map_column(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence],
    added_schema: Schema,
    keep: Sequence[str],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return the `keep` columns followed by the columns that `func` computes from `input_col`.

    `input_col` holds bytes, lists, or structs of those. `func` receives complete values totalling
    about `slice_size` elements and returns one array per column of `added_schema`. Added columns
    replace `keep` columns of the same name.
    """
    keep_cols = [quoted_col(name) for name in keep if name.lower() not in added_schema]
    new_fields = StructType.fromDDL(to_ddl(added_schema))
    schema = StructType(df.select(*keep_cols).schema.fields + new_fields.fields)
    names = schema.names
    new_types = to_arrow_schema(new_fields).types

    def map_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_size):
            *passthrough_cols, values = batch.columns
            results = (
                pa.array(result, dtype)
                for result, dtype in zip(func(values), new_types)
            )
            yield pa.record_batch([*passthrough_cols, *results], names)

    input_df = df.select(*keep_cols, input_col).toDF(
        *(f"c{i}" for i in range(len(keep_cols) + 1))
    )
    return input_df.mapInArrow(map_slices, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about `size` elements in the last column, exceeded by at most one value."""
    for batch in batches:
        offsets = lengths_to_offsets(_get_value_sizes(batch.columns[-1]))[:-1]
        yield from split_batch(batch, mark_group_starts(offsets // size))


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group spans multiple batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = np.flatnonzero(mark_group_starts(batch[key].to_numpy()))[-1]
        if last_group_start or (buffered and buffered[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per distinct value of `key`. The input must be sorted by `key`."""
    for batch in align_batches_to_groups(batches, key):
        yield from split_batch(batch, mark_group_starts(batch[key].to_numpy()))


def split_batch(
    batch: pa.RecordBatch, is_start: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices, each beginning at a row where `is_start` is true."""
    starts = np.flatnonzero(is_start).tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def _get_value_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_get_value_sizes, values.flatten()))
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()

"""Text fingerprints that support paragraph-level diffs.

A fingerprint is a base64-encoded invertible Bloom lookup table (IBLT) of paragraph digests. Its
size is independent of the text, and the difference between two fingerprints can be decoded as long
as it has somewhat fewer paragraphs than the tables have cells. A paragraph is a line stripped of
surrounding whitespace. Blank lines and paragraph order are ignored, and each occurrence of a
repeated paragraph is counted.

All operators run in a single pass with no shuffle, so null ids and duplicate rows pass through.
Null text is treated as empty. Two texts with no paragraphs have a similarity (`likeness`) of 1.
"""

import base64
from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, unbase64
from xxhash import xxh3_64_intdigest

from starmart.llm import iblt
from starmart.llm.arrays import get_lengths, to_list_array, lengths_to_parent_indices
from starmart.llm.batches import quoted_col, map_column, map_texts, text_bytes

N_CELLS = 48

_DIFF_SCHEMA = "removed: array<bigint>, added: array<bigint>, likeness: double"


def paragraph_digests(text: bytes) -> list[int]:
    """Return an unsigned digest per paragraph. Each repeat of a paragraph gets a distinct digest."""
    occurrences, digests = Counter(), []
    for paragraph in filter(None, map(bytes.strip, text.splitlines())):
        digests.append(xxh3_64_intdigest(paragraph, seed=occurrences[paragraph]))
        occurrences[paragraph] += 1
    return digests


def fingerprint(
    docs: DataFrame, n_cells: int = N_CELLS, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and the `fingerprint` of each row's text."""

    def compute_fingerprints(texts: list[bytes]) -> list[list[str]]:
        return [_written(_Paragraphs(texts).tables(n_cells))]

    return map_texts(docs, compute_fingerprints, {"fingerprint": "string"}, keep)


def compare_fingerprints(
    df: DataFrame, old_col: str, new_col: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Diff two columns of stored fingerprints without reading the original texts.

    The `change` struct holds the `removed` and `added` digests as signed integers, and `likeness`,
    the Jaccard similarity of the texts' paragraphs. It is null if either fingerprint is null, their
    sizes differ, or they are too small to decode the difference.
    """

    def compute_diffs(pairs: pa.StructArray) -> list[pa.Array]:
        sides = [side.fill_null(b"").to_pylist() for side in pairs.flatten()]
        sizes = np.where(
            get_lengths(sides[0]) == get_lengths(sides[1]), get_lengths(sides[0]), 0
        )
        diffs, is_decoded = [], np.zeros(len(pairs), bool)
        n_old = np.zeros(len(pairs), np.int64)
        for size in np.unique(sizes[sizes > 0]):
            indices = np.flatnonzero(sizes == size)
            old_tables, new_tables = (
                np.array([np.frombuffer(side[i], iblt.CELL_DTYPE) for i in indices])
                for side in sides
            )
            diff, is_decoded[indices] = iblt.peel(iblt.subtract(old_tables, new_tables))
            diffs.append(diff._replace(owners=indices[diff.owners]))
            n_old[indices] = old_tables["count"].sum(axis=1) // iblt.N_SUBTABLES
        return [
            _to_struct_array(
                _build_diff_fields(diffs, n_old), is_null=pa.array(~is_decoded)
            )
        ]

    source = struct(unbase64(quoted_col(old_col)), unbase64(quoted_col(new_col)))
    return map_column(
        df, source, compute_diffs, {"change": f"struct<{_DIFF_SCHEMA}>"}, keep
    )


def compare_versions(
    df: DataFrame,
    versions: Mapping[str, str],
    n_cells: int = N_CELLS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute the `fingerprint` of each row's text and diff it against each other version.

    `versions` maps output column names to text columns. Each output has the same fields as in
    `compare_fingerprints`, plus the version's own `fingerprint`, and is never null: if peeling
    fails, both tables are rebuilt at twice the size. Its `n_cells` field is the size that decoded.
    """

    def compute_diffs(texts: pa.StructArray) -> list:
        old, *others = (_Paragraphs(version.to_pylist()) for version in texts.flatten())
        return [
            _written(old.tables(n_cells)),
            *(_reconcile(old, new, n_cells) for new in others),
        ]

    source = struct(*map(text_bytes, ["text", *versions.values()]))
    diff_type = f"struct<{_DIFF_SCHEMA}, fingerprint: string, n_cells: bigint>"
    new_cols = {"fingerprint": "string"} | dict.fromkeys(versions, diff_type)
    return map_column(df, source, compute_diffs, new_cols, keep)


class _Paragraphs:
    def __init__(self, texts: Sequence[bytes]):
        digests = [paragraph_digests(text) for text in texts]
        self.counts = get_lengths(digests)
        self._digests = np.array(
            [digest for row in digests for digest in row], np.uint64
        )

    def tables(self, n_cells: int, mask: np.ndarray | bool = True) -> np.ndarray:
        mask = np.broadcast_to(mask, self.counts.shape)
        digests = self._digests[mask.repeat(self.counts)]
        counts = self.counts[mask]
        return iblt.build(
            digests, lengths_to_parent_indices(counts), len(counts), n_cells
        )


def _reconcile(old: _Paragraphs, new: _Paragraphs, n_cells: int) -> pa.StructArray:
    pending = np.ones(len(old.counts), bool)
    sizes = np.zeros(len(old.counts), np.int64)
    diffs, size = [], n_cells
    while len(indices := np.flatnonzero(pending)):
        tables = iblt.subtract(old.tables(size, pending), new.tables(size, pending))
        diff, is_decoded = iblt.peel(tables)
        diffs.append(diff._replace(owners=indices[diff.owners]))
        pending[indices[is_decoded]], sizes[indices] = False, size
        size *= 2
    version_fields = {
        "fingerprint": pa.array(_written(new.tables(n_cells))),
        "n_cells": sizes,
    }
    return _to_struct_array(_build_diff_fields(diffs, old.counts) | version_fields)


def _build_diff_fields(diffs: Sequence[iblt.Difference], n_old: np.ndarray) -> dict:
    empty_diff = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
    keys, row_ids, signs = map(np.concatenate, zip(empty_diff, *diffs))
    order = np.lexsort((keys.view(np.int64), row_ids))
    removed = order[signs[order] > 0]
    added = order[signs[order] < 0]
    n_removed, n_added = (
        np.bincount(row_ids[idx], minlength=len(n_old)) for idx in (removed, added)
    )
    return {
        "removed": to_list_array(keys[removed].view(np.int64), n_removed),
        "added": to_list_array(keys[added].view(np.int64), n_added),
        "likeness": 1 - (n_removed + n_added) / np.maximum(n_old + n_added, 1),
    }


def _to_struct_array(fields: dict, is_null: pa.Array | None = None) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields), mask=is_null)


def _written(tables: np.ndarray) -> list[str]:
    return [base64.b64encode(table.tobytes()).decode() for table in tables]

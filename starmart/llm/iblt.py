"""Batched invertible Bloom lookup tables (IBLTs).

Each key is inserted into three cells, each storing a count, the XOR of its keys and the XOR of
their checksums. Subtracting two tables cancels their common keys. A pure cell holds a single key,
which can be recovered and removed from its other cells to expose more pure cells. See Eppstein et
al., "What's the Difference? Efficient Set Reconciliation without Prior Context" (2011).
"""

from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import salted_hash

N_SUBTABLES = 3
CELL_DTYPE = np.dtype([("keys", "<u8"), ("checks", "<u4"), ("count", "<i4")])


class Difference(NamedTuple):
    """Decoded keys, each with its table index and sign (1 for left only, -1 for right only)."""

    keys: np.ndarray
    owners: np.ndarray
    signs: np.ndarray


def build(
    keys: np.ndarray, table_ids: np.ndarray, n_tables: int, n_cells: int
) -> np.ndarray:
    """Build IBLTs as one row of cells per table. Keys must be distinct within each table."""
    if n_cells <= 0 or n_cells % N_SUBTABLES:
        raise ValueError(
            f"the number of cells must be a positive multiple of {N_SUBTABLES}"
        )
    tables = np.zeros((n_tables, n_cells), CELL_DTYPE)
    _update_cells(tables, keys, table_ids, np.ones(len(keys), np.int32))
    return tables


def subtract(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return tables that encode the symmetric difference of `left` and `right`."""
    result = np.empty_like(left)
    result["keys"] = left["keys"] ^ right["keys"]
    result["checks"] = left["checks"] ^ right["checks"]
    result["count"] = left["count"] - right["count"]
    return result


def peel(tables: np.ndarray) -> tuple[Difference, np.ndarray]:
    """Decode by peeling. Return the keys of fully decoded tables and a per-table success mask."""
    tables, subtable_size = tables.copy(), tables.shape[1] // N_SUBTABLES
    peeled, active = [], np.arange(len(tables))
    # Each peeled key permanently empties a cell, so the cell count bounds the number of passes.
    for _ in range(tables.shape[1]):
        for subtable in range(N_SUBTABLES):
            cells = tables[
                active, subtable * subtable_size : (subtable + 1) * subtable_size
            ]
            rows, cols = np.nonzero(np.abs(cells["count"]) == 1)
            candidates = cells[rows, cols]
            is_pure = (_checksums(candidates["keys"]) == candidates["checks"]) & (
                _cell_indices(candidates["keys"], subtable, subtable_size) == cols
            )
            peeled.append(
                (
                    candidates["keys"][is_pure],
                    active[rows[is_pure]],
                    candidates["count"][is_pure],
                )
            )
            keys, table_ids, signs = peeled[-1]
            _update_cells(tables, keys, table_ids, -signs)
        active = np.unique(
            np.concatenate([table_ids for _, table_ids, _ in peeled[-N_SUBTABLES:]])
        )
        if not len(active):
            break
    is_empty = ~tables.view(np.uint8).any(axis=1)
    keys, table_ids, signs = map(np.concatenate, zip(*peeled))
    return (
        Difference(
            *(column[is_empty[table_ids]] for column in (keys, table_ids, signs))
        ),
        is_empty,
    )


def _update_cells(
    tables: np.ndarray, keys: np.ndarray, table_ids: np.ndarray, counts: np.ndarray
) -> None:
    cells = tables.reshape(-1)
    subtable_size = tables.shape[1] // N_SUBTABLES
    checksums = _checksums(keys)
    for subtable in range(N_SUBTABLES):
        idx = (
            table_ids * tables.shape[1]
            + subtable * subtable_size
            + _cell_indices(keys, subtable, subtable_size)
        )
        np.bitwise_xor.at(cells["keys"], idx, keys)
        np.bitwise_xor.at(cells["checks"], idx, checksums)
        np.add.at(cells["count"], idx, counts)


def _cell_indices(keys: np.ndarray, subtable: int, subtable_size: int) -> np.ndarray:
    return (salted_hash(keys, subtable) % subtable_size).astype(np.int64)


def _checksums(keys: np.ndarray) -> np.ndarray:
    return salted_hash(keys, N_SUBTABLES).astype(np.uint32)

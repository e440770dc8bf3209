"""Decode the first sheet of an XLSX workbook inside a Spark task.

This is the only ingestion step with no built-in Spark equivalent. It extracts raw cells and leaves
type conversion to `workbooks`. The module is pickled by value for the executors, so it must not
import anything else from this package.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from decimal import Decimal
from itertools import islice
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa

ROWS_PER_BATCH = 10_000

# Offset between the 1900 date system and the 1904 date system used by legacy Mac workbooks.
_DAYS_FROM_1900_TO_1904 = 1462
_ESCAPED_CHARACTER = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")

Cell = tuple[str | None, float | None]
"""A cell's text and, if numeric, its value as a date serial. Both are None for error cells."""


class Layout(NamedTuple):
    """The columns to read from a workbook, each given as its accepted headers in priority order.

    If `falls_back` is set, an empty cell falls back to the cell under the next accepted header.
    Otherwise the whole column is read from the highest-priority header present.
    """

    columns: Sequence[Sequence[str]]
    falls_back: bool


def decode_batches(
    batches: Iterable[pa.RecordBatch], layouts: Mapping[str, Layout], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Decode each file (name, table name and bytes) into a summary row and its data rows."""
    records = (
        {"file_name": file["file_name"], "table_name": file["table_name"], **record}
        for batch in batches
        for file in batch.to_pylist()
        for record in _decode_workbook(
            file["file_bytes"] or b"", layouts[file["table_name"]]
        )
    )
    while chunk := list(islice(records, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _decode_workbook(content: bytes, layout: Layout) -> list[dict]:
    """Decode one file, buffering its records so that a truncated sheet produces no data rows."""
    try:
        source_columns, n_columns, records = _resolve_columns(layout, {}), 0, []
        for row_no, cells in _read_first_sheet(content):
            if row_no == 1:
                source_columns, n_columns = _resolve_columns(layout, cells), len(cells)
            elif cells:
                selected_cells = [
                    _first_non_empty_cell(cells, columns) for columns in source_columns
                ]
                records.append({"row_no": row_no, "cells": selected_cells})
        return [{"n_rows": len(records), "n_columns": n_columns}, *records]
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can raise anywhere in ZIP, XML or number parsing and must not fail the job.
        return [{"error": f"{type(error).__name__}: {error}"}]


def _resolve_columns(layout: Layout, header: Mapping[int, Cell]) -> list[list[int]]:
    """Map each layout column to sheet column numbers, using the leftmost of duplicate headers."""
    column_by_header = {
        header[column][0]: column for column in sorted(header, reverse=True)
    }
    matches = [
        [column_by_header[name] for name in names if name in column_by_header]
        for names in layout.columns
    ]
    return matches if layout.falls_back else [columns[:1] for columns in matches]


def _first_non_empty_cell(
    cells: Mapping[int, Cell], columns: Iterable[int]
) -> Cell | None:
    for column in columns:
        if column in cells and cells[column][0] is not None:
            return cells[column]
    return None


def _read_first_sheet(content: bytes) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each row's number and its non-empty cells, keyed by column number."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        relationships = ElementTree.fromstring(
            archive.read("xl/_rels/workbook.xml.rels")
        )
        ns = workbook.tag.removesuffix("workbook")
        first_sheet = workbook.find(f"{ns}sheets/{ns}sheet")
        (rel_id,) = (
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        (sheet_rel,) = (rel for rel in relationships if rel.get("Id") == rel_id)
        shared_strings = [
            _extract_text(item, ns)
            for rel in relationships
            if rel.get("Type").endswith("/sharedStrings")
            for item in _iter_elements(archive, rel, f"{ns}si")
        ]
        properties = workbook.find(f"{ns}workbookPr")
        uses_1904_dates = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        day_offset = _DAYS_FROM_1900_TO_1904 if uses_1904_dates else 0

        row_no = 0
        for row in _iter_elements(archive, sheet_rel, f"{ns}row"):
            row_no, column, cells = int(row.get("r", row_no + 1)), 0, {}
            if not 0 < row_no < 2**31:
                raise ValueError(f"impossible row number {row_no}")
            for element in row.findall(f"{ns}c"):
                column = (
                    _column_number(element.get("r", "").rstrip("0123456789"))
                    or column + 1
                )
                if (cell := _parse_cell(element, ns, shared_strings, day_offset))[
                    0
                ] != "":
                    cells[column] = cell
            yield row_no, cells


def _iter_elements(
    archive: zipfile.ZipFile, rel: ElementTree.Element, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream `tag` elements from the part that `rel` targets, without retaining the full tree."""
    part_path = posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip("/")
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _parse_cell(
    element: ElementTree.Element, ns: str, shared_strings: list[str], day_offset: int
) -> Cell:
    cell_type = element.get("t", "n")
    value = element.findtext(f"{ns}v", "")
    if cell_type == "inlineStr":
        return (
            "".join(_extract_text(item, ns) for item in element.findall(f"{ns}is")),
            None,
        )
    if cell_type == "e":
        return None, None
    if cell_type == "s" and value:
        return shared_strings[int(value)], None
    if cell_type == "b" and value:
        return ("TRUE" if value == "1" else "FALSE"), None
    if cell_type == "n" and value:
        return format(Decimal(value).normalize(), "f"), float(value) + day_offset
    return value, None


def _extract_text(item: ElementTree.Element, ns: str) -> str:
    """Extract the content of a plain or rich text item, excluding phonetic hints."""
    text = "".join(
        run.findtext(f"{ns}t", "") for run in (item, *item.findall(f"{ns}r"))
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_number(letters: str) -> int:
    """Convert column letters to a number: 1 for A, 27 for AA, and 0 for an empty reference."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number

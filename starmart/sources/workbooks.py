"""Excel workbook ingestion.

Each drop folder should contain `orders.xlsx`, `customers.xlsx` and `employees.xlsx`.
`decode_workbooks` decodes the files on the executors. Downstream functions consume its output, so
a job that calls several of them should materialize that output first.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, explode, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from starmart.functions.cells import date_from_serial, parse_date, parse_id
from starmart.operators.columns import conform_to_schema, to_ddl
from starmart.operators.sizing import repartition_by_size
from starmart.sources import xlsx
from starmart.sources.landed import create_file_stream_reader
from starmart.sources.schemas import SHEET_TABLES
from starmart.storage.location import Location

log = logging.getLogger(__name__)

cloudpickle.register_pickle_by_value(xlsx)

# For each workbook, maps every column to its type and accepted headers, in priority order.
LAYOUTS = {
    "orders": {
        "order_id": ("bigint", "Order ID", "OrderID"),
        "customer_id": ("bigint", "Customer ID", "CustomerID"),
        "employee_id": ("bigint", "Employee ID", "EmployeeID"),
        "order_date": ("date", "Order Date", "OrderDate"),
        "shipped_date": ("date", "Shipped Date", "ShippedDate"),
        "required_date": ("date", "Required Date", "RequiredDate"),
        "status_id": ("int", "Status ID", "StatusID"),
    },
    "customers": {
        "customer_id": ("bigint", "ID", "CustomerID"),
        "company": ("string", "CompanyName", "Company"),
        "last_name": ("string", "Last Name", "LastName"),
        "first_name": ("string", "First Name", "FirstName"),
        "city": ("string", "City"),
        "state_province": ("string", "StateProvince"),
        "country_region": ("string", "CountryRegion", "Country/Region", "Country"),
    },
    "employees": {
        "employee_id": ("bigint", "ID", "EmployeeID"),
        "last_name": ("string", "Last Name", "LastName"),
        "first_name": ("string", "First Name", "FirstName"),
        "job_title": ("string", "Title", "JobTitle"),
        "city": ("string", "City"),
        "country_region": ("string", "CountryRegion", "Country"),
    },
}

# Data rows have a `row_no` and one cell per layout column. Each file also has a single summary
# row, which holds its row and column counts or an error message instead.
DECODED_SCHEMA = {
    "file_name": "string",
    "table_name": "string",
    "row_no": "int",
    "cells": "array<struct<text: string, day_serial: double>>",
    "n_rows": "bigint",
    "n_columns": "int",
    "error": "string",
}

_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"
_BASE_NAME = "substring_index(file_name, '/', -1)"
_FOLDER = f"left(file_name, length(file_name) - length({_BASE_NAME})) AS folder"


def read_drop_folders(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read all files under `root` using the `workbook_files` schema.

    Spark ignores zero-byte files, so those workbooks are later reported as missing.
    """
    return _load_workbook_files(spark.read, root)


def stream_drop_folders(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the files under `root` as a stream that picks up new files as they arrive."""
    return _load_workbook_files(
        create_file_stream_reader(spark, _BINARY_FILE, files_per_batch), root
    )


def decode_workbooks(
    files: DataFrame,
    tables: Sequence[str] = tuple(LAYOUTS),
    more_headers: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Decode the workbooks for `tables` into `DECODED_SCHEMA` rows, ignoring other files.

    `more_headers` maps columns to extra header aliases, tried after those in `LAYOUTS`.
    Files are repartitioned first, as decoding costs far more than shuffling the compressed bytes.
    """
    schema = StructType.fromDDL(to_ddl(DECODED_SCHEMA))
    extra_headers = more_headers or {}
    layouts = {
        table: xlsx.Layout(
            [
                [*headers, *extra_headers.get(column, ())]
                for column, (_, *headers) in LAYOUTS[table].items()
            ],
            falls_back=table != "orders",
        )
        for table in tables
    }
    decode = partial(
        xlsx.decode_batches, layouts=layouts, schema=to_arrow_schema(schema)
    )
    table_name_expr = f"substring_index({_BASE_NAME}, '.', 1) AS table_name"
    matching_files = files.where(
        expr(_BASE_NAME).isin([f"{table}.xlsx" for table in tables])
    )
    decoder_input = matching_files.selectExpr(
        "file_name", table_name_expr, "file_bytes"
    )
    return repartition_by_size(decoder_input, "file_name").mapInArrow(decode, schema)


def parse_workbook_rows(decoded: DataFrame, table: str) -> DataFrame:
    """Parse the data rows for `table` into typed columns with standardized names.

    Order workbooks read each column from the highest-priority header present. In other workbooks,
    an empty cell falls back to the cell under the next accepted header.
    """
    data_rows = decoded.where(f"table_name = '{table}' AND row_no IS NOT NULL")
    typed_columns = {
        column: _parse_cell(f"cells[{index}]", data_type)
        for index, (column, (data_type, *_)) in enumerate(LAYOUTS[table].items())
    }
    return data_rows.withColumns(typed_columns).selectExpr(
        "file_name", "row_no", *typed_columns
    )


def build_sheet_tables(decoded: DataFrame) -> dict[str, DataFrame]:
    """Build the three `xl_` source tables from the decoded rows."""
    tables = {f"xl_{table}": parse_workbook_rows(decoded, table) for table in LAYOUTS}
    tables["xl_customers"] = tables["xl_customers"].withColumnRenamed(
        "customer_id", "id"
    )
    tables["xl_employees"] = tables["xl_employees"].withColumnRenamed(
        "employee_id", "id"
    )
    return {
        name: conform_to_schema(df, SHEET_TABLES[name]) for name, df in tables.items()
    }


def get_unreadable_workbooks(decoded: DataFrame) -> DataFrame:
    """Return the file name and error message of each workbook that failed to decode."""
    return decoded.where("error IS NOT NULL").select("file_name", "error")


def report_skipped(skipped: DataFrame, location: Location) -> None:
    """Write the `file_name` and `error` of any skipped workbooks and log the report location."""
    if n_skipped := skipped.count():
        location.write(skipped)
        log.warning(
            "skipped %d workbooks, which are all listed in %s", n_skipped, location
        )


def get_workbook_status(files: DataFrame, decoded: DataFrame) -> DataFrame:
    """Classify each folder's expected workbooks as `ok` (with counts), `missing` or `unreadable`."""
    table_names = explode(lit(list(LAYOUTS)))
    expected = (
        files.selectExpr(_FOLDER).distinct().withColumn("table_name", table_names)
    )
    summaries = decoded.where("row_no IS NULL").selectExpr(
        _FOLDER, "table_name", "n_rows", "n_columns", "error"
    )
    status_expr = """
        CASE WHEN error IS NOT NULL THEN 'unreadable'
             WHEN n_rows IS NULL THEN 'missing'
             ELSE 'ok' END AS status"""
    return expected.join(summaries, ["folder", "table_name"], "left").selectExpr(
        "folder", "table_name", status_expr, "n_rows", "n_columns", "error"
    )


def get_skipped_workbooks(status: DataFrame) -> DataFrame:
    """Return file name and error for missing or unreadable workbooks from `get_workbook_status`."""
    return status.where("status != 'ok'").selectExpr(
        "concat(folder, table_name, '.xlsx') AS file_name",
        "coalesce(error, status) AS error",
    )


def _load_workbook_files(
    reader: DataFrameReader | DataStreamReader, root: str
) -> DataFrame:
    files = reader.format("binaryFile").option("recursiveFileLookup", True).load(root)
    return files.selectExpr(
        "path AS file_name",
        "CAST(modificationTime AS timestamp_ntz) AS modified_at",
        "content AS file_bytes",
    )


def _parse_cell(cell_expr: str, data_type: str) -> Column:
    text = expr(f"{cell_expr}.text")
    if data_type == "string":
        return text
    if data_type == "date":
        return coalesce(
            date_from_serial(expr(f"{cell_expr}.day_serial")), parse_date(text)
        )
    return parse_id(text, data_type)

"""Tests for Excel workbook ingestion. All files, including the corrupt ones, are synthetic."""

import math
import zipfile
from collections import Counter
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from starmart.sources import queries, workbooks
from starmart.sources.schemas import WORKBOOK_FILES
from tests.support.cells import reference_parse_id, reference_parse_timestamp
from tests.support.frames import collect_multiset, make_df, rows_of
from tests.support.xlsx import ERROR, RawCell, read_cells_with_regex, build_workbook


def make_workbook_files_df(spark, contents):
    return make_df(
        spark, WORKBOOK_FILES, [(name, None, data) for name, data in contents.items()]
    )


def read_rows(spark, table, content, **options):
    decoded_df = workbooks.decode_workbooks(
        make_workbook_files_df(spark, {f"{table}.xlsx": content}), **options
    )
    return rows_of(
        workbooks.parse_workbook_rows(decoded_df, table)
        .drop("file_name")
        .orderBy("row_no")
    )


def test_parses_numeric_and_text_order_cells(spark):
    content = build_workbook(
        [
            (
                "Shipped Date",
                "OrderID",
                "order date",
                "Order Date",
                "Status ID",
                "Order Date",
            ),
            (45351.75, 17.9, "2020-01-01", "3/4/2006 9:05", "2.0", "2020-01-01"),
            (),
            ("45351", " 0018 ", None, ERROR, 2**31),
            (1e12, "1.2E+3"),
            (None, RawCell("><v>1.2E+3</v>")),
        ]
    )
    assert read_rows(spark, "orders", content) == [
        (2, 17, None, None, date(2006, 3, 4), date(2024, 2, 29), None, 2),
        (4, 18, *[None] * 6),
        (5, *[None] * 7),
        (6, 1200, *[None] * 6),
    ]


def test_header_fallback_applies_only_to_customers_and_employees(spark):
    orders = build_workbook([("OrderID", "Order ID"), (1, None), (2, 3)])
    assert [row[1] for row in read_rows(spark, "orders", orders)] == [None, 3]
    employees = build_workbook(
        [("EmployeeID", "ID"), (1, None), (2, ERROR), (3, ""), (4, "x"), (5, 6)]
    )
    assert [row[1] for row in read_rows(spark, "employees", employees)] == [
        1,
        2,
        3,
        None,
        6,
    ]


def test_accepts_custom_header_aliases(spark):
    content = build_workbook([("Job Title",), ("Clerk",)])
    assert "Clerk" not in read_rows(spark, "employees", content)[0]
    header_aliases = {"job_title": ["Job Title"]}
    assert (
        read_rows(spark, "employees", content, more_headers=header_aliases)[0][4]
        == "Clerk"
    )


def test_preserves_text_across_cell_encodings(spark):
    rich_text = "<r><t>Ri</t></r><r><rPr><b/></rPr><t>ch</t></r><rPh><t>hint</t></rPh>"
    expected_by_cell = {
        " a\r\n<b> & 🍞 ": " a\r\n<b> & 🍞 ",
        "nan": "nan",
        RawCell(f't="inlineStr"><is>{rich_text}</is>'): "Rich",
        RawCell('t="str"><f>A1</f><v>computed</v>'): "computed",
        RawCell('t="b"><v>1</v>'): "TRUE",
        "a_x000D_b _x005F_x000D_ _xD800_": "a\rb _x000D_ _xD800_",
        1200.0: "1200",
        RawCell("><v>2.50E-7</v>"): "0.00000025",
    }
    content = build_workbook([("Company",), *((cell,) for cell in expected_by_cell)])
    assert [row[2] for row in read_rows(spark, "customers", content)] == list(
        expected_by_cell.values()
    )


def test_infers_missing_row_and_cell_references(spark):
    header_xml = '<c r="AA1" t="inlineStr"><is><t>Order ID</t></is></c>'
    rows_xml = (
        f'<row>{header_xml}</row><row><c r="Z2"><v>1</v></c><c><v>2</v></c></row>'
    )
    assert [
        row[:2] for row in read_rows(spark, "orders", build_workbook([], rows_xml))
    ] == [(2, 2)]


def test_supports_1904_date_system(spark):
    content = build_workbook(
        [("Order ID", "Order Date"), (1, 1)], options='<workbookPr date1904="1"/>'
    )
    assert read_rows(spark, "orders", content)[0][:5] == (
        2,
        1,
        None,
        None,
        date(1904, 1, 2),
    )


def test_corrupt_files_are_reported_and_yield_no_rows(spark):
    rows = [
        ("ID", "", ERROR, " "),
        (1,),
        ("",),
        (" ",),
        (None, None, None, None, ERROR),
    ]
    files_df = make_workbook_files_df(
        spark,
        {
            "customers.xlsx": build_workbook(rows),
            "employees.xlsx": build_workbook([]),
            "a/orders.xlsx": None,
            "a/customers.xlsx": build_workbook(rows)[:-30],
            "a/employees.xlsx": build_workbook(
                [], '<row r="2"><c r="A2"><v>1</v></c></row><row'
            ),
            "a/b/orders.xlsx": b"",
            "a/b/customers.xlsx": build_workbook(
                rows, leave_out="xl/sharedStrings.xml"
            ),
            "a/b/Employees.xlsx": build_workbook(rows),
            "c/~$orders.xlsx": build_workbook(rows),
        },
    )
    decoded_df = workbooks.decode_workbooks(files_df)
    status = workbooks.get_workbook_status(files_df, decoded_df).collect()
    assert {row[:2]: row[2:5] for row in status if row.status != "missing"} == {
        ("", "customers"): ("ok", 3, 3),
        ("", "employees"): ("ok", 0, 0),
        **{("a/", table): ("unreadable", None, None) for table in workbooks.LAYOUTS},
        **{
            ("a/b/", table): ("unreadable", None, None)
            for table in ("orders", "customers")
        },
    }
    assert len(status) == 4 * 3
    assert all(bool(row.error) == (row.status == "unreadable") for row in status)
    assert collect_multiset(decoded_df.filter("row_no > 0"), "file_name") == {
        ("customers.xlsx",): 3
    }


def test_reads_drop_folders_and_treats_empty_files_as_missing(spark, tmp_path):
    drop_dir = tmp_path / "2024" / "week 1"
    drop_dir.mkdir(parents=True)
    (drop_dir / "orders.xlsx").write_bytes(build_workbook([("Order ID",), (7,)]))
    (drop_dir / "customers.xlsx").touch()
    files_df = workbooks.read_drop_folders(spark, str(tmp_path))
    decoded_df = workbooks.decode_workbooks(files_df)
    assert rows_of(
        workbooks.build_sheet_tables(decoded_df)["xl_orders"], "order_id"
    ) == [(7,)]
    status = dict(
        rows_of(
            workbooks.get_workbook_status(files_df, decoded_df), "table_name", "status"
        )
    )
    assert status == {"orders": "ok", "customers": "missing", "employees": "missing"}


def read_sheets_with_regex(source_dir, table):
    for file in pq.read_table(source_dir / "workbook_files.parquet").to_pylist():
        if file["file_name"].endswith(f"/{table}.xlsx"):
            try:
                yield file["file_name"], read_cells_with_regex(
                    file["file_bytes"] or b""
                )
            except zipfile.BadZipFile:
                continue


def cast_cell(cell, data_type):
    if cell is None:
        return None
    if isinstance(cell, float):
        if data_type == "date":
            return date(1899, 12, 30) + timedelta(math.floor(cell))
        return f"{cell:.15g}" if data_type == "string" else int(cell)
    if data_type == "date":
        return (
            reference_parse_timestamp(cell) and reference_parse_timestamp(cell).date()
        )
    return cell if data_type == "string" else reference_parse_id(cell)


@pytest.mark.parametrize("table", workbooks.LAYOUTS)
def test_generated_workbook_rows_match_regex_parser(spark, data_dir, table):
    expected = Counter()
    for file_name, rows in read_sheets_with_regex(data_dir / "sf0.1", table):
        column_by_header = {
            text: letter for letter, text in reversed(rows.pop(1, {}).items())
        }
        for row_no, cells in rows.items():
            values = []
            for data_type, *headers in workbooks.LAYOUTS[table].values():
                candidates = (
                    cells.get(column_by_header.get(header)) for header in headers
                )
                values.append(
                    cast_cell(
                        next((c for c in candidates if c is not None), None), data_type
                    )
                )
            expected[(file_name, row_no, *values)] += 1
    ingest = getattr(queries, f"ingest_workbook_{table}")
    assert (
        expected
        and collect_multiset(ingest(spark, str(data_dir / "sf0.1"))) == expected
    )


def test_generated_workbook_row_and_column_counts_match_regex_parser(spark, data_dir):
    expected = {
        file_name: (len(rows.keys() - {1}), len(rows.get(1, {})))
        for table in workbooks.LAYOUTS
        for file_name, rows in read_sheets_with_regex(data_dir / "sf0.1", table)
    }
    readable_df = queries.ingest_workbooks(spark, str(data_dir / "sf0.1")).filter(
        "status = 'ok'"
    )
    assert {
        f"{row.folder}{row.table_name}.xlsx": row[3:] for row in readable_df.collect()
    } == expected

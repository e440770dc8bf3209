"""Source tables small enough to check by hand. All names and values are synthetic test data."""

import pyarrow.parquet as pq

from starmart.sources.schemas import SCHEMAS
from tests.support.frames import make_arrow_table
from tests.support.xlsx import build_workbook

LEGACY_CUSTOMERS = {
    "row_no": "bigint",
    **dict.fromkeys(("company_name", "company", "contact_name", "city"), "string"),
    **dict.fromkeys(("region", "state_province", "country"), "string"),
    "credit_limit": "decimal(19,4)",
}


def write_sources(output_dir, tables):
    """Write every source table as Parquet. Any table missing from `tables` is written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in (SCHEMAS | {"db_legacy_customers": LEGACY_CUSTOMERS}).items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_sheet_rows(table_name, file_name, *rows):
    """Build the rows of one ingested workbook, with row numbers starting at 2."""
    return [
        {
            **dict(zip(SCHEMAS[table_name], row)),
            "file_name": file_name,
            "row_no": row_no,
        }
        for row_no, row in enumerate(rows, 2)
    ]


def make_extract_rows(table_name, extracted_at, *rows):
    """Build the rows of one incremental extract."""
    return [
        {**dict(zip(SCHEMAS[table_name], row)), "extracted_at": extracted_at}
        for row in rows
    ]


_SHEET_ORDERS = [
    (11, "1", 3, "2024-01-01", "2024-01-02"),
    (20, "1", 2, "2/29/2024", "2024-03-01"),
    (21, "1.0", 3, "2024-02-29", "soon"),
]
_SHEET_CUSTOMERS = [("1", "Alpha", "Kim", "Lee", "Reno", None, "USA")]
_SHEET_EMPLOYEES = [(2, "Clash", "Xi"), (3, "Three", "Cy")]
_HEADERS = {
    "orders": ("Order ID", "Customer ID", "Employee ID", "Order Date", "Shipped Date"),
    "customers": (
        "ID",
        "Company",
        "Last Name",
        "First Name",
        "City",
        "Notes",
        "Country/Region",
    ),
    "employees": ("ID", "Last Name", "First Name"),
}

# Order 10 has two territories, 11 is in both sources, 12 has an unknown customer, 13 has neither
# employee nor date, 20 resolves to the database's employee 2, and 21 has no valid shipped date.
SMALL_SOURCES = {
    "db_customers": [
        ("AAA", "Alpha", "Ana de Luz", "Lyon", None, "France"),
        ("BBB", "Beta", "Solo", None, "WA", "USA"),
        ("CCC", "", None, "Oslo"),
    ],
    "db_employees": [(1, "One", "Ada"), (2, "Two", "Bo")],
    "db_regions": [(7, "East  "), (9, "West")],
    "db_territories": [("01581", "North  ", 7), ("02116", "South", 9)],
    "db_employee_territories": [(1, "01581"), (1, "02116"), (2, "2116")],
    "db_orders": [
        (10, "AAA", 1, "2024-01-06", "2024-01-20", "2024-01-08"),
        (11, "BBB", 2, "2024-01-08", "2024-03-01"),
        (12, "ZZZ", 1, "2024-02-04", None, "2024-02-05"),
        (13, "CCC"),
    ],
    "xl_orders": make_sheet_rows("xl_orders", "drop/orders.xlsx", *_SHEET_ORDERS),
    "xl_customers": make_sheet_rows(
        "xl_customers", "drop/customers.xlsx", *_SHEET_CUSTOMERS
    ),
    "xl_employees": make_sheet_rows(
        "xl_employees", "drop/employees.xlsx", *_SHEET_EMPLOYEES
    ),
    "workbook_files": [
        (f"drop/{name}.xlsx", "2024-03-02", build_workbook([_HEADERS[name], *rows]))
        for name, rows in zip(
            _HEADERS, (_SHEET_ORDERS, _SHEET_CUSTOMERS, _SHEET_EMPLOYEES)
        )
    ],
    "db_order_updates": make_extract_rows(
        "db_order_updates",
        "2024-03-10",
        (11, "BBB", 2, "2024-01-08", "2024-03-01", "2024-03-02"),
        (5, "ZZZ", 2, "2024-03-04"),
    ),
    "db_customer_updates": make_extract_rows(
        "db_customer_updates", "2024-03-10", ("ZZZ", "Zeta"), ("AAA", "Alpha Renamed")
    ),
}

# Combined data quality issues: conflicting and duplicate keys, IDs at their type's limits, assorted
# padding, characters that sort differently in UTF-16, and cycles in the manager hierarchy.
EDGE_CASE_SOURCES = {
    "db_legacy_customers": [
        (90, "", "Older name", "Ana de Luz", None, "Newer", "Older", "nan", "0.0001"),
        (-3, " ", "Loses to a space", None, "", "", "Older"),
        *((row_no, "Twin") for row_no in range(11)),
    ],
    "db_customers": [
        ("AAA", 'Say "A", \\ then\r\nB ', " Ana  de\tLuz ", "", "", "nan"),
        ("aaa", "Café Ünï", "  ", "Köln", " ", ""),
        ("BBB", "🍞" * 255, "Solo", "Oslo", None, "🍞land"),
        ("EX_7", "Café  ÜNÏ!", None, "KÖLN", None, "～land"),
        ("8", None, "", None, None, "USA"),
        ("", "Blank", "A B C D", "Reno", None, "USA "),
        ("～", "Tilde"),
        ("🍞", "Tilde"),
    ],
    "xl_customers": make_sheet_rows(
        "xl_customers",
        "b.xlsx",
        ("007", "Loses to the database" * 20),
        ("8.9", "café ünï", "", None, " köln", "", "", "USA"),
        ("n/a", "No id"),
        ("-0.5", "", None, None, "?", None, None, ""),
        ("+9", "Loses to file a"),
    )
    + make_sheet_rows(
        "xl_customers", "a.xlsx", ("\t9 ", "Tilde", "L", "F", "Reno", None, " ", "USA")
    )
    * 2,
    "db_employees": [
        (1, "Torvessik", "Ilvane", "", None, "", 2),
        (2, None, "\t", "Lead", None, None, 3),
        (3, " Same ", None, None, None, None, 1),
        (10, "Same", "", None, None, None, 10),
        (-4, "Minus", "Mia", None, None, None, 3),
        (5, "Orphan", "Oli", None, None, None, 99),
    ],
    "xl_employees": make_sheet_rows(
        "xl_employees",
        "a.xlsx",
        (7, "Sheet", "Sam", "", "Old title", None, None, "Old country"),
        (None, "No id"),
        (1, "Loses"),
        (6, "Six", None, " "),
        (7, "Repeated"),
    ),
    "db_regions": [
        (11, "Calvessa "),
        (11, "Old"),
        (11, None),
        (2, None),
        (3, " "),
        (3, " "),
    ],
    "db_territories": [
        ("007", "\tVelmorrin", 11),
        ("7", "Same number", 2),
        ("08", " ", 3),
        ("9", None, 2),
        ("10", "Velmorrin", 99),
        ("x", "No number", None),
    ],
    "db_employee_territories": [
        (1, "7"),
        (1, "0007"),
        (1, "9"),
        (2, "1"),
        (2, "8"),
        (3, "x"),
        (3, "8.0"),
        (10, "10"),
        (7, "9"),
        (404, "8"),
        (404, "10"),
    ],
    "db_orders": [
        (
            -(2**63),
            "AAA",
            1,
            "2023-12-31 23:59:59.999999",
            "2024-01-01",
            "2024-01-01 08:00",
            3,
        ),
        (
            2**63 - 1,
            "aaa",
            2,
            "2023-03-26 02:30",
            "2023-03-27",
            "2023-03-29",
            0,
            1,
            "12.50",
            "",
        ),
        (0, " Aaa\u200b", 3, "2022-01-01", None, "2021-12-30"),
        (1, "bbb\t", 404, "2023-01-01"),
        (2, "", 10, "2023-01-01", None, "2023-01-01"),
        (3, "\u200b", -4, None, None, "2023-05-05"),
        (4, "BBB", 1, "2023-07-01", "2023-07-02", "2023-07-02"),
        (5, "EX_7", 7, "2023-07-01", None, "2023-07-09"),
        (6,),
    ],
    "xl_orders": make_sheet_rows(
        "xl_orders",
        "b.xlsx",
        (4, "7", 1, "7/1/2023", "7/2/2023 9:05"),
        (None, "9", 1, "1999-12-31T23:59:59.5", None, "2025-02-01"),
        (50, "8", 6, "2023-02-30", "2023-03-01", None, "2147483648"),
        (
            51,
            "99999999999999999999",
            None,
            " 12/31/2023\n",
            "2023-12-31 24:00",
            "",
            "+2.7",
        ),
        (52, "-0.5", 5, "0000-01-01", "44260"),
    )
    * 2
    + make_sheet_rows(
        "xl_orders", "a.xlsx", (50, "8.0", 7, "2023-02-28", "1/3/2023"), (50, "8", 7)
    ),
    "db_order_updates": make_extract_rows(
        "db_order_updates",
        "2025-01-08 00:00:00.000001",
        (4, "BBB", 1, "2023-07-01 12:00", None, "2023-07-02"),
        (60, "NEW", 3, "2025-03-01", None, "2025-03-02"),
        (0, None, 3),
        (61, "AAA", 1, "1999-01-01"),
    )
    * 2
    + make_extract_rows(
        "db_order_updates",
        "2025-01-08",
        (4, "AAA", 2, "2023-08-01"),
        (60, "AAA", 1, "2025-02-28"),
        (50, "8", 7, "2023-02-28"),
    ),
    "db_customer_updates": make_extract_rows(
        "db_customer_updates",
        "2025-01-15",
        ("NEW", "Second name", "Nu Ova"),
        ("EX_8", "Takes a sheet code"),
        ("8", "", " ", None, "", "USA"),
        ("AAA", "Too long " * 40),
        ("ABC", "Arrives late"),
    )
    * 2
    + make_extract_rows("db_customer_updates", "2025-01-08", ("NEW", "First name")),
}

# A source database that uses different column names and omits most optional columns.
OPERATIONAL_DATABASE = (
    "CREATE TABLE Orders (OrderID INT, CustomerID VARCHAR(5), EmployeeID INT, OrderDate TIMESTAMP)",
    "INSERT INTO Orders VALUES (1, 'AAA', 4, '2024-03-31 02:30:00.000001')",
    "CREATE TABLE Customers (CustomerID VARCHAR(5), Company VARCHAR(40), Region VARCHAR(9))",
    "INSERT INTO Customers VALUES ('AAA', ' Alpha ', '')",
    "CREATE TABLE Employees (EmployeeID INT, JobTitle VARCHAR(9))",
    "INSERT INTO Employees VALUES (4, NULL)",
    "CREATE TABLE Region (RegionID INT, RegionName VARCHAR(9))",
    "INSERT INTO Region VALUES (7, 'East')",
    "CREATE TABLE Territories (TerritoryID VARCHAR(9), RegionID INT)",
    "INSERT INTO Territories VALUES ('01', 7)",
    "CREATE TABLE EmployeeTerritories (EmployeeID INT, TerritoryID VARCHAR(9))",
    "INSERT INTO EmployeeTerritories VALUES (4, '1')",
)

"""Standardize and merge orders from the database and spreadsheet sources."""

from pyspark.sql import DataFrame

from starmart.functions.cells import parse_date, parse_id
from starmart.functions.codes import (
    EMPLOYEE_PREFIX,
    SHEET_CUSTOMER_PREFIX,
    prefixed_code,
)
from starmart.operators.columns import add_missing_columns
from starmart.operators.dedupe import deduplicate_by_key
from starmart.sources.schemas import DB, DB_ORDERS, SHEET_POSITION, SHEETS, XL_ORDERS

DATE_COLUMNS = ("order_date", "shipped_date", "required_date")


def standardize_db_orders(db_orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Map database orders to the common order schema and append `extra_columns`."""
    df = add_missing_columns(db_orders, DB_ORDERS)
    coded_df = df.withColumn(
        "employee_code", prefixed_code(EMPLOYEE_PREFIX, df.employee_id)
    )
    return coded_df.selectExpr(
        f"'{DB}' AS source",
        *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in SHEET_POSITION.items()),
        "order_id",
        "customer_id AS customer_code",
        "employee_code",
        *(f"CAST({name} AS date) AS {name}" for name in DATE_COLUMNS),
        "status_id",
        *extra_columns,
    )


def standardize_sheet_orders(xl_orders: DataFrame) -> DataFrame:
    """Map spreadsheet orders to the common order schema. Unparseable IDs and dates become null."""
    df = add_missing_columns(xl_orders, XL_ORDERS)
    parsed_df = df.withColumns(
        {
            "customer_code": prefixed_code(
                SHEET_CUSTOMER_PREFIX, parse_id(df.customer_id)
            ),
            "employee_code": prefixed_code(EMPLOYEE_PREFIX, df.employee_id),
            "status_id": parse_id(df.status_id, "int"),
            **{name: parse_date(df[name]) for name in DATE_COLUMNS},
        }
    )
    return parsed_df.selectExpr(
        f"'{SHEETS}' AS source",
        *SHEET_POSITION,
        "order_id",
        "customer_code",
        "employee_code",
        *DATE_COLUMNS,
        "status_id",
    )


def unify_orders(db_orders: DataFrame, sheet_orders: DataFrame) -> DataFrame:
    """Merge standardized orders into one row per order ID.

    The database row takes precedence, followed by the first spreadsheet row by file and row number.

    The ID is the database's primary key, so its rows need no deduplication. Only their IDs are
    shuffled, for the anti join. The sort-merge join hint reuses the ordering from the spreadsheet
    deduplication and stops Spark from broadcasting an ID column that is only small when compressed.
    """
    deduplicated_df = deduplicate_by_key(sheet_orders, "order_id", *SHEET_POSITION)
    db_ids = db_orders.selectExpr("order_id").hint("merge")
    return db_orders.unionByName(deduplicated_df.join(db_ids, "order_id", "left_anti"))

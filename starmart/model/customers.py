"""Standardize and merge customers from the database and spreadsheet sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.functions.cells import parse_id
from starmart.functions.codes import (
    DB_CUSTOMER_PREFIX,
    SHEET_CUSTOMER_PREFIX,
    prefixed_code,
)
from starmart.functions.text import empty_to_null, first_non_empty, split_contact
from starmart.model.tables import DIM_CUSTOMER
from starmart.operators.columns import add_missing_columns, union_all
from starmart.operators.dedupe import deduplicate_by_key
from starmart.operators.numbering import number_copies, number_rows
from starmart.sources.schemas import (
    ALTERNATE_COLUMNS,
    DB,
    DB_CUSTOMERS,
    SHEET_POSITION,
    SHEETS,
    XL_CUSTOMERS,
)

# Database rows have a null file, so they sort first: by code, or by position if the source has no
# ID column. Spreadsheet rows follow, ordered by file and row number.
CUSTOMER_SORT_COLUMNS = (*SHEET_POSITION, "source_position", "customer_code")

_ATTRIBUTES = [
    name for name in DIM_CUSTOMER.columns if name != DIM_CUSTOMER.surrogate_key
]


def standardize_db_customers(db_customers: DataFrame, *extra_columns: str) -> DataFrame:
    """Map database customers to the dimension schema and append `extra_columns`.

    The customer ID is used as the code. Without an ID column, codes are generated from row
    positions. Database row order is not guaranteed, so rows are numbered by `row_no` if present,
    otherwise by all columns from left to right. Empty values fall back to their alternate column.
    """
    if "customer_id" in db_customers.columns:
        coded_df = db_customers.withColumn("customer_code", db_customers.customer_id)
    else:
        order_by = sorted(db_customers.columns, key=lambda name: name != "row_no")
        coded_df = with_positional_codes(db_customers, DB_CUSTOMER_PREFIX, order_by)
    optional_columns = {
        **DB_CUSTOMERS,
        **ALTERNATE_COLUMNS["db_customers"],
        "source_position": "bigint",
    }
    df = add_missing_columns(coded_df, optional_columns)
    first_name, last_name = split_contact(df.contact_name)
    standardized_df = df.withColumns(
        {
            "company": first_non_empty(df.company_name, df.company),
            "last_name": last_name,
            "first_name": first_name,
            "state_province": first_non_empty(df.region, df.state_province),
            "country_region": df.country,
        }
    )
    return standardized_df.selectExpr(
        f"'{DB}' AS source", *_ATTRIBUTES, "source_position", *extra_columns
    )


def standardize_sheet_customers(xl_customers: DataFrame) -> DataFrame:
    """Map spreadsheet customers to the dimension schema, keeping the source file and row number.

    The code is the prefixed ID, or the prefixed row position if there is no ID column.
    """
    if "id" in xl_customers.columns:
        code = prefixed_code(SHEET_CUSTOMER_PREFIX, parse_id(xl_customers.id))
        coded_df = xl_customers.withColumn("customer_code", code)
    else:
        coded_df = with_positional_codes(
            xl_customers, SHEET_CUSTOMER_PREFIX, list(SHEET_POSITION)
        )
    df = add_missing_columns(coded_df, XL_CUSTOMERS)
    standardized_df = df.withColumns(
        {
            "company": empty_to_null(df.company),
            "country_region": first_non_empty(df.country_region, df.country),
        }
    )
    return standardized_df.selectExpr(
        f"'{SHEETS}' AS source", *_ATTRIBUTES, *SHEET_POSITION
    )


def with_positional_codes(
    df: DataFrame, prefix: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a global, zero-based `source_position` and a prefixed `customer_code` derived from it."""
    copies_df = number_copies(df, "_copy")
    numbered_df = number_rows(
        copies_df, "source_position", [*order_by, "_copy"], start=0
    ).drop("_copy")
    return numbered_df.withColumn(
        "customer_code", prefixed_code(prefix, col("source_position"))
    )


def unify_customers(db_customers: DataFrame, xl_customers: DataFrame) -> DataFrame:
    """Union both sources and deduplicate by customer code.

    Keeps the first row in `CUSTOMER_SORT_COLUMNS` order and drops rows with a null code.
    """
    combined_df = union_all(
        [
            standardize_db_customers(db_customers),
            standardize_sheet_customers(xl_customers),
        ]
    )
    return deduplicate_by_key(combined_df, "customer_code", *SHEET_POSITION)

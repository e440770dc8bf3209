"""Standardize and merge employees from the database and spreadsheet sources."""

from pyspark.sql import DataFrame

from starmart.functions.codes import EMPLOYEE_PREFIX, prefixed_code
from starmart.functions.text import first_non_empty
from starmart.operators.columns import add_missing_columns, union_all
from starmart.operators.dedupe import deduplicate_by_key
from starmart.sources.schemas import (
    ALTERNATE_COLUMNS,
    DB_EMPLOYEES,
    SHEET_POSITION,
    XL_EMPLOYEES,
)

# Database rows have a null file, so they sort first, by ID. Spreadsheet rows follow, ordered by
# file and row number.
EMPLOYEE_SORT_COLUMNS = (*SHEET_POSITION, "employee_id")

_ATTRIBUTES = ("last_name", "first_name", "job_title", "city", "country_region")


def unify_employees(db_employees: DataFrame, xl_employees: DataFrame) -> DataFrame:
    """Union both sources and deduplicate by employee ID.

    Keeps the first row in `EMPLOYEE_SORT_COLUMNS` order. The sources share one ID space, so the
    database takes precedence when an ID appears in both.
    """
    db_df = add_missing_columns(
        db_employees, DB_EMPLOYEES | ALTERNATE_COLUMNS["db_employees"]
    )
    job_title = first_non_empty(db_df.title, db_df.job_title)
    db_df = db_df.withColumns({"job_title": job_title, "country_region": db_df.country})
    sheet_df = add_missing_columns(xl_employees, XL_EMPLOYEES)
    sheet_df = sheet_df.withColumns(
        {
            "job_title": first_non_empty(sheet_df.title, sheet_df.job_title),
            "country_region": first_non_empty(
                sheet_df.country_region, sheet_df.country
            ),
        }
    )
    combined_df = union_all(
        [
            db_df.selectExpr("employee_id", *_ATTRIBUTES),
            sheet_df.selectExpr("id AS employee_id", *_ATTRIBUTES, *SHEET_POSITION),
        ]
    )
    coded_df = combined_df.withColumn(
        "employee_code", prefixed_code(EMPLOYEE_PREFIX, combined_df.employee_id)
    )
    return deduplicate_by_key(coded_df, "employee_code", *SHEET_POSITION)

"""Declared schemas for all source tables.

`db_` tables come from the operational database. `xl_` tables hold rows from Excel workbooks, with
ids and dates as raw user-entered text, plus the source file name and sheet row number.
"""

from starmart.operators.columns import Schema

DB, SHEETS = "db", "xl"

DB_ORDERS = {
    "order_id": "bigint",
    "customer_id": "string",
    "employee_id": "bigint",
    "order_date": "timestamp_ntz",
    "required_date": "timestamp_ntz",
    "shipped_date": "timestamp_ntz",
    "status_id": "int",
    "ship_via": "int",
    "freight": "decimal(12,2)",
    "ship_country": "string",
}
DB_CUSTOMERS = {
    "customer_id": "string",
    "company_name": "string",
    "contact_name": "string",
    "city": "string",
    "state_province": "string",
    "country": "string",
}
DB_EMPLOYEES = {
    "employee_id": "bigint",
    "last_name": "string",
    "first_name": "string",
    "title": "string",
    "city": "string",
    "country": "string",
    "reports_to": "bigint",
    "notes": "string",
}
DB_REGIONS = {"region_id": "bigint", "region_description": "string"}
DB_TERRITORIES = {
    "territory_id": "string",
    "territory_description": "string",
    "region_id": "bigint",
}
DB_EMPLOYEE_TERRITORIES = {"employee_id": "bigint", "territory_id": "string"}

SHEET_POSITION = {"file_name": "string", "row_no": "int"}
XL_ORDERS = {
    "order_id": "bigint",
    "customer_id": "string",
    "employee_id": "bigint",
    "order_date": "string",
    "shipped_date": "string",
    "required_date": "string",
    "status_id": "string",
    "notes": "string",
    **SHEET_POSITION,
}
XL_CUSTOMERS = {
    "id": "string",
    "company": "string",
    "last_name": "string",
    "first_name": "string",
    "city": "string",
    "state_province": "string",
    "country_region": "string",
    "country": "string",
    "notes": "string",
    **SHEET_POSITION,
}
XL_EMPLOYEES = {
    "id": "bigint",
    "last_name": "string",
    "first_name": "string",
    "title": "string",
    "job_title": "string",
    "city": "string",
    "country_region": "string",
    "country": "string",
    **SHEET_POSITION,
}

WORKBOOK_FILES = {
    "file_name": "string",
    "modified_at": "timestamp_ntz",
    "file_bytes": "binary",
}

DB_TABLES: dict[str, Schema] = {
    "db_orders": DB_ORDERS,
    "db_customers": DB_CUSTOMERS,
    "db_employees": DB_EMPLOYEES,
    "db_regions": DB_REGIONS,
    "db_territories": DB_TERRITORIES,
    "db_employee_territories": DB_EMPLOYEE_TERRITORIES,
}
SHEET_TABLES: dict[str, Schema] = {
    "xl_orders": XL_ORDERS,
    "xl_customers": XL_CUSTOMERS,
    "xl_employees": XL_EMPLOYEES,
}
# Subsequent database extracts. Each row is a full snapshot of its record as of `extracted_at`.
UPDATE_TABLES: dict[str, Schema] = {
    "db_order_updates": {**DB_ORDERS, "extracted_at": "timestamp_ntz"},
    "db_customer_updates": {**DB_CUSTOMERS, "extracted_at": "timestamp_ntz"},
}

MODEL_SOURCES = {**DB_TABLES, **SHEET_TABLES}
SCHEMAS = {**MODEL_SOURCES, **UPDATE_TABLES, "workbook_files": WORKBOOK_FILES}

# Columns some databases use alongside or instead of a declared column. A row may populate either.
ALTERNATE_COLUMNS: dict[str, Schema] = {
    "db_customers": {"company": "string", "region": "string"},
    "db_employees": {"job_title": "string"},
}

# The id column is optional in customer tables. Without it, codes are derived from row position.
OPTIONAL_ID_COLUMNS = {"db_customers": "customer_id", "xl_customers": "id"}

"""Build the denormalized reporting view, with one row per order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, monthname, year

from starmart.functions.measures import clip_flag
from starmart.functions.text import full_name, null_sentinel
from starmart.model.tables import FACT_ORDERS
from starmart.operators.columns import select_existing_columns
from starmart.operators.lookup import join_dimensions
from starmart.operators.sizing import is_broadcastable
from starmart.sources.landed import Tables
from starmart.storage.scratch import materialize

DATE_COLUMNS = (
    "date_value",
    "year",
    "month",
    "month_name",
    "day_of_week",
    "is_weekend",
)
CUSTOMER_COLUMNS = ("company", "customer_city", "country_region")

STAR_JOIN_COLUMNS = (
    *FACT_ORDERS.columns,
    *DATE_COLUMNS,
    *CUSTOMER_COLUMNS,
    "emp_first",
    "emp_last",
    "territory_name",
    "region_name",
)
VIEW_COLUMNS = (*STAR_JOIN_COLUMNS, "employee", "delivered_flag", "not_delivered_flag")


def select_customer_attributes(customers: DataFrame) -> DataFrame:
    """Select the view's customer attributes, the customer code and, if present, the key."""
    renamed_df = customers.withColumnRenamed("city", "customer_city")
    return select_existing_columns(
        renamed_df, ("customer_code", "customer_key", *CUSTOMER_COLUMNS)
    )


def select_employee_attributes(employees: DataFrame) -> DataFrame:
    """Select the view's employee attributes, the employee code and, if present, the key.

    The full name is computed once per employee here, so filters on it can be pushed below the join.
    """
    employees_with_names = employees.withColumns(
        {
            "emp_first": employees.first_name,
            "emp_last": employees.last_name,
            "employee": full_name(employees.first_name, employees.last_name),
        }
    )
    columns = ("employee_code", "employee_key", "emp_first", "emp_last", "employee")
    return select_existing_columns(employees_with_names, columns)


def with_clean_country(df: DataFrame) -> DataFrame:
    """Replace the missing-value sentinel in `country_region` with null."""
    return df.withColumn("country_region", null_sentinel(df.country_region))


def star_join(tables: Tables) -> DataFrame:
    """Join the stored fact table to its five dimensions without cleaning any values."""
    return _join_dimensions(tables).selectExpr(*STAR_JOIN_COLUMNS)


def order_view(tables: Tables) -> DataFrame:
    """Build the order view from stored warehouse tables."""
    return build_order_view(_join_dimensions(tables))


def build_order_view(joined_df: DataFrame) -> DataFrame:
    """Build the order view from the result of a star join run in Spark or in a database.

    Null employee names become empty strings and null measures become 0. The full name, year and
    abbreviated month name are derived if the input lacks those columns.
    """
    date_value = joined_df.date_value.try_cast("date")
    fallbacks = {
        "employee": lambda: full_name(joined_df.emp_first, joined_df.emp_last),
        "year": lambda: year(date_value),
        "month_name": lambda: coalesce(monthname(date_value), lit("Unknown")),
    }
    cleaned_df = with_clean_country(joined_df).withColumns(
        {
            **{
                name: derive()
                for name, derive in fallbacks.items()
                if name not in joined_df.columns
            },
            "date_value": date_value,
            "emp_first": expr("coalesce(emp_first, '')"),
            "emp_last": expr("coalesce(emp_last, '')"),
            "orders_delivered": expr("coalesce(orders_delivered, 0)"),
            "orders_not_delivered": expr("coalesce(orders_not_delivered, 0)"),
            "delivered_flag": clip_flag(joined_df.orders_delivered),
            "not_delivered_flag": clip_flag(joined_df.orders_not_delivered),
        }
    )
    return select_existing_columns(cleaned_df, VIEW_COLUMNS)


def _join_dimensions(tables: Tables) -> DataFrame:
    """Join the fact table to its dimensions.

    The region is resolved through the territory, not the fact's own `region_key`. Broadcastable
    dimensions are joined last so that their columns are never shuffled.
    """
    territories_with_region = tables["dim_territory"].join(
        tables["dim_region"], "region_key", "left"
    )
    territories = territories_with_region.selectExpr(
        "territory_key", "territory_name", "region_name"
    )
    dimensions = {
        "date_key": tables["dim_date"].selectExpr("date_key", *DATE_COLUMNS),
        "territory_key": materialize(territories, "territories"),
        "employee_key": select_employee_attributes(tables["dim_employee"]).drop(
            "employee_code", "employee"
        ),
        "customer_key": select_customer_attributes(tables["dim_customer"]).drop(
            "customer_code"
        ),
    }
    ordered_dimensions = dict(
        sorted(dimensions.items(), key=lambda item: is_broadcastable(item[1]))
    )
    return join_dimensions(tables["fact_orders"], ordered_dimensions, ["order_id"])

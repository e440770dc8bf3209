"""Schemas, keys and constraints of the eight warehouse tables."""

from dataclasses import dataclass

from starmart.operators.columns import Schema


@dataclass(frozen=True)
class Field:
    """A column definition. `parent` makes it a foreign key to that table's same-named column."""

    name: str
    data_type: str
    max_length: int | None = None
    required: bool = False
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. Loads only insert rows with a new natural key."""

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...]
    natural_key: tuple[str, ...]

    @property
    def schema(self) -> Schema:
        return {field.name: field.data_type for field in self.fields}

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def parents(self) -> list[str]:
        return [field.parent for field in self.fields if field.parent]

    @property
    def surrogate_key(self) -> str | None:
        """The generated primary key column, or None if the primary key is the natural key."""
        return None if self.primary_key == self.natural_key else self.primary_key[0]


DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", "int", required=True),
        Field("date_value", "date", required=True),
        Field("year", "int"),
        Field("quarter", "int"),
        Field("month", "int"),
        Field("month_name", "string", max_length=20),
        Field("day", "int"),
        Field("day_of_week", "int"),
        Field("is_weekend", "int"),
    ),
    primary_key=("date_key",),
    natural_key=("date_key",),
)

DIM_REGION = Table(
    "dim_region",
    (
        Field("region_key", "bigint", required=True),
        Field("region_code", "string", max_length=20),
        Field("region_name", "string", max_length=100),
    ),
    primary_key=("region_key",),
    natural_key=("region_code",),
)

DIM_TERRITORY = Table(
    "dim_territory",
    (
        Field("territory_key", "bigint", required=True),
        Field("territory_code", "string", max_length=20),
        Field("territory_name", "string", max_length=150),
        Field("region_key", "bigint", parent="dim_region"),
    ),
    primary_key=("territory_key",),
    natural_key=("territory_code",),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    (
        Field("customer_key", "bigint", required=True),
        Field("customer_code", "string", max_length=50),
        Field("company", "string", max_length=255),
        Field("last_name", "string", max_length=100),
        Field("first_name", "string", max_length=100),
        Field("city", "string", max_length=100),
        Field("state_province", "string", max_length=100),
        Field("country_region", "string", max_length=100),
    ),
    primary_key=("customer_key",),
    natural_key=("customer_code",),
)

DIM_EMPLOYEE = Table(
    "dim_employee",
    (
        Field("employee_key", "bigint", required=True),
        Field("employee_code", "string", max_length=50),
        Field("last_name", "string", max_length=100),
        Field("first_name", "string", max_length=100),
        Field("job_title", "string", max_length=100),
        Field("city", "string", max_length=100),
        Field("country_region", "string", max_length=100),
    ),
    primary_key=("employee_key",),
    natural_key=("employee_code",),
)

DIM_ORDER = Table(
    "dim_order",
    (
        Field("order_id", "bigint", required=True),
        Field("customer_code", "string", max_length=50),
        Field("employee_code", "string", max_length=50),
        Field("order_date", "date"),
        Field("shipped_date", "date"),
        Field("status_id", "int"),
    ),
    primary_key=("order_id",),
    natural_key=("order_id",),
)

EMPLOYEE_TERRITORY_BRIDGE = Table(
    "employee_territory_bridge",
    (
        Field("employee_key", "bigint", required=True, parent="dim_employee"),
        Field("territory_key", "bigint", required=True, parent="dim_territory"),
    ),
    primary_key=("employee_key", "territory_key"),
    natural_key=("employee_key", "territory_key"),
)

FACT_ORDERS = Table(
    "fact_orders",
    (
        Field("fact_key", "bigint", required=True),
        Field("order_id", "bigint", parent="dim_order"),
        Field("customer_key", "bigint", parent="dim_customer"),
        Field("employee_key", "bigint", parent="dim_employee"),
        Field("orders_delivered", "int"),
        Field("orders_not_delivered", "int"),
        Field("region_key", "bigint", parent="dim_region"),
        Field("territory_key", "bigint", parent="dim_territory"),
        Field("date_key", "int", parent="dim_date"),
    ),
    primary_key=("fact_key",),
    natural_key=("order_id",),
)

DIMENSIONS = (
    DIM_DATE,
    DIM_REGION,
    DIM_TERRITORY,
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_ORDER,
)

# Listed in load order: parent tables come before the tables that reference them.
TABLES = {
    table.name: table for table in (*DIMENSIONS, EMPLOYEE_TERRITORY_BRIDGE, FACT_ORDERS)
}

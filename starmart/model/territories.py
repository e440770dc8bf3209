"""Sales regions, territories and employee territory assignments.

Territory codes in assignments often lack their leading zeros, so both sides are parsed to an
integer join key, `territory_number`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starmart.functions.cells import parse_id
from starmart.functions.codes import EMPLOYEE_PREFIX, REGION_PREFIX, prefixed_code
from starmart.functions.text import strip_text
from starmart.model.tables import EMPLOYEE_TERRITORY_BRIDGE, DIM_REGION
from starmart.operators.columns import add_missing_columns, select_existing_columns
from starmart.operators.dedupe import deduplicate_by_key
from starmart.sources.schemas import DB_REGIONS, DB_TERRITORIES

REGION_SORT_COLUMNS = ("region_id",)
TERRITORY_SORT_COLUMNS = ("territory_code",)


def standardize_regions(db_regions: DataFrame) -> DataFrame:
    """Deduplicate regions by ID, keeping the minimum trimmed name, and add the region code."""
    df = add_missing_columns(db_regions, DB_REGIONS)
    region_name = F.min(strip_text(df.region_description)).alias("region_name")
    regions = df.groupBy(df.region_id).agg(region_name)
    return regions.withColumn(
        "region_code", prefixed_code(REGION_PREFIX, regions.region_id)
    )


def standardize_territories(db_territories: DataFrame) -> DataFrame:
    """Return each territory's code (its source ID), trimmed name, region ID and region code."""
    df = add_missing_columns(db_territories, DB_TERRITORIES)
    standardized_df = df.withColumns(
        {
            "territory_name": strip_text(df.territory_description),
            "region_code": prefixed_code(REGION_PREFIX, df.region_id),
        }
    )
    return standardized_df.selectExpr(
        "territory_id AS territory_code", "territory_name", "region_id", "region_code"
    )


def standardize_assignments(db_employee_territories: DataFrame) -> DataFrame:
    """Return each assignment's employee code and territory number (null if unparseable)."""
    df = db_employee_territories
    standardized_df = df.withColumns(
        {
            "employee_code": prefixed_code(EMPLOYEE_PREFIX, df.employee_id),
            "territory_number": parse_id(df.territory_id),
        }
    )
    return standardized_df.selectExpr("employee_code", "territory_number")


def with_region(territories: DataFrame, regions: DataFrame) -> DataFrame:
    """Add the region name and, if available, the region key. Both are null if no region matches."""
    return territories.join(
        select_existing_columns(regions, DIM_REGION.columns), "region_code", "left"
    )


def with_territory_number(territories: DataFrame) -> DataFrame:
    """Add `territory_number`, the territory code parsed as an integer."""
    return territories.withColumn(
        "territory_number", parse_id(territories.territory_code)
    )


def join_assigned_territories(
    assignments: DataFrame, territories: DataFrame
) -> DataFrame:
    """Inner join assignments to territories on `territory_number`.

    If several codes parse to the same number, use the territory with the lowest surrogate key, or
    the lowest code if keys have not been assigned yet.
    """
    tiebreaker = (
        "territory_key" if "territory_key" in territories.columns else "territory_code"
    )
    deduplicated_df = deduplicate_by_key(
        with_territory_number(territories), "territory_number", tiebreaker
    )
    return assignments.join(deduplicated_df, "territory_number").drop(
        "territory_number"
    )


def with_primary_territory(
    employees: DataFrame, assignments: DataFrame, territories: DataFrame
) -> DataFrame:
    """Add the columns of each employee's primary territory, to which their orders are attributed.

    The primary territory is the assigned territory with the lowest number. If that number has no
    match, the columns are null; there is no fallback to the next assignment.
    """
    primary_assignments = assignments.groupBy(assignments.employee_code).agg(
        expr("min(territory_number) AS territory_number")
    )
    return employees.join(
        join_assigned_territories(primary_assignments, territories),
        "employee_code",
        "left",
    )


def build_bridge(
    assignments: DataFrame, dim_employee: DataFrame, dim_territory: DataFrame
) -> DataFrame:
    """Return distinct employee and territory key pairs for assignments matching both dimensions."""
    joined_df = join_assigned_territories(assignments, dim_territory).join(
        dim_employee, "employee_code"
    )
    return joined_df.selectExpr(*EMPLOYEE_TERRITORY_BRIDGE.columns).distinct()

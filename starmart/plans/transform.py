"""Transform step: write the star schema to staging."""

from pyspark.sql import DataFrame

from starmart.model.facts import build_staged_facts
from starmart.model.star import StarSchema
from starmart.model.tables import DIMENSIONS
from starmart.operators.columns import union_all
from starmart.operators.dedupe import count_keys
from starmart.reports.counts import with_view_columns, aggregate_grouping_sets
from starmart.reports.rankings import top_by
from starmart.reports.trends import month_year_summary
from starmart.session import map_concurrently
from starmart.sources.landed import Tables
from starmart.storage.scratch import materialize
from starmart.storage.versions import VersionedFolder, get_table_location

STAGED_FACT = "fact_orders_staged"

# Natural key column of each staged table.
STAGED_KEYS = {table.name: table.natural_key[0] for table in DIMENSIONS} | {
    STAGED_FACT: "order_id"
}


def stage_star_schema(
    star: StarSchema, staging: VersionedFolder
) -> dict[str, DataFrame]:
    """Stage the six dimensions and the fact table, atomically replacing the previous version.

    The fact table is built from the persisted dimensions, so its foreign keys match them.
    """
    with staging.new_version() as folder:

        def write_dimension(name: str) -> DataFrame:
            return get_table_location(folder, name).write(getattr(star, name))

        staged = map_concurrently(
            star.spark, write_dimension, (table.name for table in DIMENSIONS)
        )
        facts = build_staged_facts(staged, star.assignments, star.territories)
        return {
            **staged,
            STAGED_FACT: get_table_location(folder, STAGED_FACT).write(facts),
        }


def describe_staged(staged: Tables) -> DataFrame:
    """Return the row, column and distinct natural key counts of each staged table."""
    return union_all(
        count_keys(staged[name], key).selectExpr(
            f"'{name}' AS table_name",
            "n_rows",
            f"{len(staged[name].columns)} AS n_columns",
            "n_keys",
        )
        for name, key in STAGED_KEYS.items()
    )


def build_spot_check_reports(dim_order: DataFrame) -> dict[str, DataFrame]:
    """Build three small reports that let a domain expert sanity-check the staged orders."""
    groupings = [("customer_code",), ("employee_code",), ("date_value",)]
    counts = materialize(
        aggregate_grouping_sets(with_view_columns(dim_order), groupings), "spot-checks"
    )
    # Each report drops null labels, which also excludes the rows of the other two grouping sets.
    return {
        "top_customer_codes": top_by(counts, "customer_code"),
        "top_employee_codes": top_by(counts, "employee_code"),
        "month_year_summary": month_year_summary(counts),
    }

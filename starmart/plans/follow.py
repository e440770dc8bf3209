"""Incremental upserts that keep current orders and customers beside the insert-only warehouse."""

import logging

from starmart.model.star import StarSchema
from starmart.model.tables import DIM_CUSTOMER, DIM_ORDER
from starmart.storage.location import Location
from starmart.warehouse import merge

log = logging.getLogger(__name__)


def merge_incremental_extracts(
    star: StarSchema, root: Location
) -> dict[str, merge.MergedTable]:
    """Upsert incremental extracts into `dim_order` and `dim_customer`; refresh `monthly_summary`.

    The first run initializes the tables from the base sources. Each step is idempotent, so an
    interrupted run can simply be restarted.
    """
    merge_specs = (
        (DIM_ORDER, merge.upsert_orders, "db_order_updates"),
        (DIM_CUSTOMER, merge.upsert_customers, "db_customer_updates"),
    )
    tables = {}
    for table, upsert, source_name in merge_specs:
        target = tables[table.name] = merge.MergedTable(root / table.name, table.schema)
        if not target.exists():
            target.store(getattr(star, table.name))
        outcome_counts = (
            upsert(target, star.sources[source_name]).groupBy("outcome").count()
        )
        log.info("merged %s: %s", table.name, dict(outcome_counts.collect()))

    summary = merge.MergedTable(root / "monthly_summary", merge.MONTHLY_SUMMARY_SCHEMA)
    months = merge.refresh_monthly_summary(summary, tables[DIM_ORDER.name].read())
    log.info("%d months of the summary changed", months.filter("changed").count())
    return {**tables, "monthly_summary": summary}

"""Dashboard refresh: precompute every report as a table that a front end can render directly.

<name>.parquet                reports on the whole warehouse
<selection>/<name>.parquet    reports on the orders in one selection
"""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starmart.operators.codebook import DictionaryEncoder
from starmart.operators.columns import select_existing_columns, union_all
from starmart.quality.profile import null_profile
from starmart.quality.unmatched import missing_customer_rows
from starmart.reports import kpis, listings, rankings, trends
from starmart.reports.counts import aggregate_grouping_sets
from starmart.reports.selection import Selection
from starmart.session import run_concurrently
from starmart.sources.landed import Tables
from starmart.storage.scratch import materialized
from starmart.storage.versions import VersionedFolder, get_table_location

Report = Callable[[DataFrame], DataFrame]
Writer = Callable[[str, DataFrame], DataFrame]

# Reports that need only counts, with their grouping columns. One scan computes all the counts.
_DAY = ("date_value", "year")
_PLACE = ("region_name", "territory_name")
_COUNTRY_GROUPING = ("country_region",)
AGGREGATE_REPORTS: dict[str, tuple[Report, tuple[str, ...]]] = {
    "delivery_kpis": (kpis.delivery_kpis, _DAY),
    "yearly_stats": (kpis.yearly_stats, _DAY),
    "monthly_delivery_split": (trends.monthly_delivery_split, _DAY),
    "monthly_delivered_labeled": (trends.monthly_delivered_labeled, _DAY),
    "weekend_split": (trends.weekend_split, _DAY),
    "weekday_month_heatmap": (trends.weekday_month_heatmap, _DAY),
    "deliveries_by_region": (rankings.deliveries_by_region, _PLACE),
    "deliveries_by_territory": (rankings.deliveries_by_territory, _PLACE),
    "country_stats": (rankings.country_stats, _COUNTRY_GROUPING),
    "top_customers": (rankings.top_customers, ("company",)),
    "top_employees": (rankings.top_employees, ("employee",)),
}
LISTINGS = ("order_details", "latest_orders")
UNFILTERED_REPORTS: dict[str, Report] = {
    "filter_options": listings.filter_options,
    "null_profile": null_profile,
    "missing_customer_rows": missing_customer_rows,
}

# Per report, the SQL expressions that extract each label and its delivered-order count from a row.
_DELIVERED_CELLS = {
    "delivery_kpis": {"'total'": "delivered"},
    "yearly_stats": {"CAST(year AS string)": "delivered"},
    "monthly_delivery_split": {"date_format(month_start, 'yyyy-MM')": "delivered"},
    "weekend_split": {"'weekend'": "weekend_count", "'weekday'": "weekday_count"},
    "weekday_month_heatmap": {
        f"concat(weekday_name, ' {month}')": f"`{column}`"
        for column, month in trends.HEATMAP_MONTHS.items()
    },
    "deliveries_by_region": {"region_name": "delivered"},
    "deliveries_by_territory": {"territory_name": "delivered"},
    "country_stats": {"country_region": "delivered"},
    "top_customers": {"company": "delivered"},
    "top_employees": {"employee": "delivered"},
}


def refresh_dashboard(
    view: DataFrame, selections: Mapping[str, Selection], output: VersionedFolder
) -> dict[str, DataFrame]:
    """Write all reports and return them keyed by path, such as `all/country_stats`.

    The order view is materialized for the duration of the refresh, so its joins run once and all
    reports read the same snapshot. The previous outputs are replaced atomically.
    """
    with output.new_version() as folder, materialized(
        view, "order-view", compact=True
    ) as snapshot:
        reports = {}

        def write(path: str, df: DataFrame) -> DataFrame:
            reports[path] = get_table_location(folder.compact(), path).write(df)
            return reports[path]

        def write_unfiltered(report_name: str) -> None:
            write(report_name, UNFILTERED_REPORTS[report_name](snapshot))

        jobs = [
            partial(_write_selection, selection.apply(snapshot), name, write)
            for name, selection in selections.items()
        ]
        jobs += [
            partial(write_unfiltered, report_name) for report_name in UNFILTERED_REPORTS
        ]
        run_concurrently(view.sparkSession, *jobs)
        return reports


def extract_delivered_counts(reports: Tables, selections: Iterable[str]) -> DataFrame:
    """Return every delivered-order count on the dashboard, by selection, report and label."""

    def unpivot_report(selection: str, report_name: str) -> DataFrame:
        cell_exprs = _DELIVERED_CELLS[report_name]
        stack_args = ", ".join(
            f"{label}, {count}" for label, count in cell_exprs.items()
        )
        return reports[f"{selection}/{report_name}"].selectExpr(
            f"'{report_name}' AS report",
            f"stack({len(cell_exprs)}, {stack_args}) AS (label, delivered)",
        )

    return union_all(
        union_all(
            unpivot_report(selection, report_name) for report_name in _DELIVERED_CELLS
        ).select(lit(selection).alias("selection"), "*")
        for selection in selections
    )


def _write_selection(orders: DataFrame, selection: str, write: Writer) -> None:
    groupings = list(
        dict.fromkeys(group_by for _, group_by in AGGREGATE_REPORTS.values())
    )
    with materialized(
        aggregate_grouping_sets(orders, groupings), "dashboard-counts"
    ) as counts:

        def write_report(report_name: str) -> None:
            build_report, group_by = AGGREGATE_REPORTS[report_name]
            write(
                f"{selection}/{report_name}",
                build_report(_filter_by_grouping(counts, group_by)),
            )

        jobs = [partial(_write_listings, orders, counts, selection, write)]
        jobs += [
            partial(write_report, report_name) for report_name in AGGREGATE_REPORTS
        ]
        run_concurrently(orders.sparkSession, *jobs)


def _write_listings(
    orders: DataFrame, counts: DataFrame, selection: str, write: Writer
) -> None:
    """Write the listings, dictionary-encoding low-cardinality geography columns for the sort."""
    dictionaries = {
        f"_{group_by[0]}": _filter_by_grouping(counts, group_by).select(*group_by)
        for group_by in (_PLACE, _COUNTRY_GROUPING)
    }
    encoder = DictionaryEncoder(dictionaries)
    encoded_df = listings.order_details(
        encoder.encode(orders), (*listings.LISTED_COLUMNS, *dictionaries)
    )
    decoded_df = select_existing_columns(
        encoder.decode(encoded_df), (*listings.LISTED_COLUMNS, "position")
    )
    details_df = write(f"{selection}/order_details", decoded_df)
    latest_df = details_df.filter(f"position <= {listings.LATEST_ORDERS_LIMIT}")
    write(f"{selection}/latest_orders", listings.latest_orders(latest_df))


def _filter_by_grouping(counts: DataFrame, group_by: tuple[str, ...]) -> DataFrame:
    return counts.filter(f"counted_by = '{group_by[0]}'")

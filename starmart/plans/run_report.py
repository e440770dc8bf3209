"""The persisted report of a batch run, as one table with a row per section and label."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from starmart.operators.columns import conform_to_schema, create_small_df
from starmart.storage.location import Location
from starmart.storage.versions import get_table_location
from starmart.warehouse.store import Warehouse

log = logging.getLogger(__name__)

REPORT_SCHEMA = {
    "section": "string",
    "label": "string",
    "n": "bigint",
    "delivered": "bigint",
    "position": "int",
    "error": "string",
}


class RunReport:
    """Collects the sections of a run report. All are small, except for the skipped workbooks."""

    def __init__(self, workbook_status: DataFrame | None):
        self._workbook_status = workbook_status
        self._rows: list[tuple] = []

    def add_counts(self, section: str, counts: Mapping[str, int]) -> None:
        """Add a section with one count per label."""
        self._rows += [(section, label, count) for label, count in counts.items()]

    def add_differences(self, summary: DataFrame) -> None:
        """Add the counts of rows found in only one source, from `count_differences`."""
        for row in summary.collect():
            self.add_counts(f"only_in_{row.source}", {row.table_name: row.n_only_here})

    def add_spot_checks(self, rankings: Mapping[str, DataFrame]) -> None:
        """Add and log the `build_spot_check_reports` results, whose first column is the label."""
        for section, ranking in rankings.items():
            section_df = ranking.select(
                ranking.columns[0], "n_orders", "delivered", "position"
            )
            for label, n_orders, delivered, position in section_df.collect():
                log.info(
                    "%s: %s has %d of %d delivered", section, label, delivered, n_orders
                )
                self._rows.append((section, label, n_orders, delivered, position))

    def store(self, location: Location) -> None:
        """Write the report, including every skipped workbook, and log its location."""
        report_df = create_small_df(location.spark, REPORT_SCHEMA, self._rows)
        if self._workbook_status is not None:
            skipped_df = self._workbook_status.filter("status != 'ok'").selectExpr(
                "status AS section",
                "concat(folder, table_name, '.xlsx') AS label",
                "error",
            )
            if n_skipped := skipped_df.count():
                log.warning(
                    "skipped %d workbooks, which are all listed in the report",
                    n_skipped,
                )
            report_df = report_df.union(conform_to_schema(skipped_df, REPORT_SCHEMA))
        location.write(report_df)
        log.info("the report of this run is in %s", location)


def get_report_location(warehouse: Warehouse, run: int) -> Location:
    """Return the location of a run's report in the warehouse."""
    return get_table_location(warehouse.report_folder(run), "run_report")

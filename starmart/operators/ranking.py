"""Positions in reports. For tables that grow with the data, see `numbering`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from starmart.functions import ColumnOrName


def sort_report(report: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort a short report, such as one row per month or country, and keep it in one file."""
    return report.repartition(1).sortWithinPartitions(*order_by)


def rank_report(report: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort a short report and add each row's `position`."""
    position = row_number().over(Window.orderBy(*order_by))
    return report.withColumn("position", position).sortWithinPartitions(*order_by)


def top_n(rows: DataFrame, limit: int, *order_by: ColumnOrName) -> DataFrame:
    """The first `limit` rows with their `position`. Each task passes on only its own best."""
    return rank_report(rows.orderBy(*order_by).limit(limit), *order_by)


def top_n_per_group(
    rows: DataFrame, group_by: Sequence[str], limit: int, *order_by: ColumnOrName
) -> DataFrame:
    """The first `limit` rows of each group with their `position`, cut before the shuffle too."""
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("position", position).filter(f"position <= {limit:d}")

"""Delivery KPIs: total, delivered and undelivered order counts and percentages."""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, explode, expr, lit, when

from starmart.functions.measures import safe_percent
from starmart.operators.columns import drop_null_keys, create_small_df, union_all
from starmart.operators.ranking import sort_report
from starmart.reports.counts import COUNT_MEASURES, aggregate_counts
from starmart.reports.selection import FILTER_FIELDS, Selection


def delivery_kpis(rows: DataFrame) -> DataFrame:
    """Return a single row of KPIs. Empty input yields 0, 0, 0, 0.0, 100.0."""
    return _with_percentages(aggregate_counts(rows))


def yearly_stats(rows: DataFrame) -> DataFrame:
    """Return the KPIs for each year in which an order was placed."""
    return sort_report(
        _with_percentages(aggregate_counts(drop_null_keys(rows, "year"), "year")),
        "year",
    )


def compare_selections(
    rows: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    """Compute the KPIs for each named selection in a single pass over the rows."""
    match_exprs = (
        when(selection.condition(), name) for name, selection in selections.items()
    )
    matched = rows.withColumn("selection", explode(array_compact(array(*match_exprs))))
    names = create_small_df(
        rows.sparkSession, {"selection": "string"}, ([name] for name in selections)
    )
    return _with_percentages(
        names.join(aggregate_counts(matched, "selection"), "selection", "left").fillna(
            0
        )
    )


def delivery_cube(rows: DataFrame) -> DataFrame:
    """Return the counts for every subset of the four filter fields, identified by `grouped_by`.

    The grouping sets are expanded from the finest-grained aggregate rather than from individual
    orders. The grand total is computed separately because it must exist even for empty input.
    """
    base_counts = aggregate_counts(rows, *FILTER_FIELDS)
    sizes = range(1, len(FILTER_FIELDS) + 1)
    grouping_sets = [
        list(subset) for size in sizes for subset in combinations(FILTER_FIELDS, size)
    ]
    field_name_exprs = ", ".join(
        f"IF(grouping({field}) = 0, '{field}', NULL)" for field in FILTER_FIELDS
    )
    subtotals = base_counts.groupingSets(grouping_sets, *FILTER_FIELDS).agg(
        expr(f"concat_ws(',', {field_name_exprs}) AS grouped_by"),
        *(expr(f"sum({name}) AS {name}") for name in COUNT_MEASURES),
    )
    grand_total = aggregate_counts(base_counts).withColumn("grouped_by", lit("all"))
    return union_all([subtotals, grand_total]).selectExpr(
        "grouped_by", *FILTER_FIELDS, *COUNT_MEASURES
    )


def _with_percentages(counts: DataFrame) -> DataFrame:
    """Add `pct_delivered` and its complement `pct_not_delivered`, so they always sum to 100."""
    pct_delivered = safe_percent(
        counts.delivered, counts.delivered + counts.not_delivered, 1
    )
    return counts.withColumns(
        {
            "pct_delivered": pct_delivered.cast("double"),
            "pct_not_delivered": (100 - pct_delivered).cast("double"),
        }
    )

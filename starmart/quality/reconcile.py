"""Reconcile the database and sheet sources using null-safe comparison of their raw keys."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from starmart.operators.columns import drop_null_keys, create_small_df, union_all
from starmart.operators.ranking import top_n
from starmart.quality.profile import source_key, with_source_key
from starmart.session import map_concurrently
from starmart.sources.landed import Tables
from starmart.sources.schemas import DB, SHEETS

log = logging.getLogger(__name__)

SHARED_TABLES = ("orders", "customers", "employees")
SAMPLE_SIZE = 5

_OTHER_SOURCE = {DB: SHEETS, SHEETS: DB}
_SUMMARY_SCHEMA = {
    "table_name": "string",
    "source": "string",
    "n_rows": "bigint",
    "n_only_here": "bigint",
}


def count_differences(sources: Tables) -> DataFrame:
    """Count total rows and rows with no key match in the other source, per table and source."""
    return union_all(
        _summarize_key_counts(_count_rows_by_key(sources, table), table)
        for table in SHARED_TABLES
    )


def find_missing_keys(sources: Tables) -> DataFrame:
    """Return every non-null key that exists in only one source, with its row count."""
    return union_all(
        drop_null_keys(_count_rows_by_key(sources, table), "_key")
        .filter(f"{DB} = 0 OR {SHEETS} = 0")
        .selectExpr(
            f"'{table}' AS table_name",
            f"IF({DB} > 0, '{DB}', '{SHEETS}') AS source",
            "CAST(_key AS string) AS key_text",
            f"{DB} + {SHEETS} AS n_rows",
        )
        for table in SHARED_TABLES
    )


def reconcile(sources: Tables, limit: int = SAMPLE_SIZE) -> tuple[DataFrame, DataFrame]:
    """Return the `count_differences` summary and the unmatched rows with the lowest keys as JSON."""
    spark = sources["db_orders"].sparkSession

    def collect_key_stats(table: str) -> list:
        # Use a single query so the summary and the lowest keys reuse the same shuffle.
        counts = _count_rows_by_key(sources, table)
        lowest_keys = union_all(
            _get_lowest_unmatched_keys(counts, source, limit)
            for source in _OTHER_SOURCE
        )
        return union_all([_summarize_key_counts(counts, table), lowest_keys]).collect()

    summary, samples = [], []
    for table, rows in map_concurrently(
        spark, collect_key_stats, SHARED_TABLES
    ).items():
        summary += [row for row in rows if row.n_rows is not None]
        for source in _OTHER_SOURCE:
            keys = [
                row.lowest
                for row in rows
                if row.n_rows is None and row.source == source
            ]
            samples.append(_sample_rows(sources, table, source, keys, limit))
    return create_small_df(spark, _SUMMARY_SCHEMA, summary), union_all(samples)


def report_differences(sources: Tables) -> DataFrame:
    """Log the counts and sample rows from `reconcile`, and return the counts."""
    summary, samples = reconcile(sources)
    for table, source, n_rows, n_unmatched in summary.collect():
        log.info(
            "%d of %d %s are only in source %s", n_unmatched, n_rows, table, source
        )
    for sample in samples.collect():
        log.info("only in %s_%s: %s", sample.source, sample.table_name, sample.row_json)
    return summary


def _with_join_key(sources: Tables, table: str, source: str) -> DataFrame:
    """Add the `_key` join key, casting customer ids to string to match the database type."""
    name = f"{source}_{table}"
    (key,) = source_key(name)
    df = with_source_key(sources[name], name)
    return df.withColumn("_key", key.cast("string") if table == "customers" else key)


def _count_rows_by_key(sources: Tables, table: str) -> DataFrame:
    """Count rows per key, with one count column for each source.

    One aggregation covers both directions and combines duplicate keys before the shuffle.
    """
    keys = union_all(
        _with_join_key(sources, table, source).selectExpr(
            "_key", f"{source == DB} AS in_db"
        )
        for source in _OTHER_SOURCE
    )
    return keys.groupBy("_key").agg(
        expr(f"count_if(in_db) AS {DB}"), expr(f"count_if(NOT in_db) AS {SHEETS}")
    )


def _summarize_key_counts(counts: DataFrame, table: str) -> DataFrame:
    totals = counts.selectExpr(
        *(
            f"""named_struct(
                'source', '{source}',
                'n_rows', coalesce(sum({source}), 0),
                'n_only_here', coalesce(sum({source}) FILTER (WHERE {other_source} = 0), 0)) AS {source}"""
            for source, other_source in _OTHER_SOURCE.items()
        )
    )
    return totals.selectExpr(
        f"'{table}' AS table_name", f"inline(array({DB}, {SHEETS}))"
    )


def _get_lowest_unmatched_keys(counts: DataFrame, source: str, limit: int) -> DataFrame:
    # Reference both count columns so the shuffle matches the summary's and Spark reuses it.
    unmatched = counts.filter(f"{source} > 0 AND {_OTHER_SOURCE[source]} = 0")
    lowest_keys = unmatched.orderBy(asc_nulls_last("_key")).limit(limit)
    return lowest_keys.selectExpr(f"'{source}' AS source", "_key AS lowest")


def _sample_rows(
    sources: Tables, table: str, source: str, keys: list, limit: int
) -> DataFrame:
    df = _with_join_key(sources, table, source)
    key_filter = df["_key"].isin([key for key in keys if key is not None])
    if None in keys:
        key_filter |= df["_key"].isNull()
    json_rows = df.filter(key_filter).selectExpr(
        "_key", "to_json(struct(* EXCEPT (_key))) AS row_json"
    )
    return top_n(json_rows, limit, asc_nulls_last("_key"), "row_json").selectExpr(
        f"'{table}' AS table_name",
        f"'{source}' AS source",
        "position",
        "CAST(_key AS string) AS key_text",
        "row_json",
    )

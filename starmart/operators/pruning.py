"""Data skipping: prune files and row groups that cannot contain a given set of keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

MAX_RANGES = 32


class KeySet:
    """The distinct integer keys of a small table, used to filter large tables."""

    def __init__(self, rows: DataFrame, key: str):
        self._key = key
        self._keys = rows.select(key).distinct()
        self._ranges = build_key_range_filter(rows, key)

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter `df` to these keys. A small key set is broadcast, so `df` is not shuffled."""
        return df.filter(self._ranges).join(self._keys, self._key, "left_semi")


def build_key_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate that covers all non-null integer keys with at most `MAX_RANGES` ranges.

    The predicate is pushed down to Parquet file and row group statistics, so a table clustered by
    the key is only scanned where matches can occur.
    """
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    bucket_width = (max_key - min_key) // MAX_RANGES + 1
    buckets = keys_df.groupBy(
        expr(f"(CAST({key} AS decimal(20)) - ({min_key})) DIV {bucket_width}")
    )
    ranges = buckets.agg(F.min(key), F.max(key)).dropna().collect()
    return expr(
        " OR ".join(f"{key} BETWEEN {low}L AND {high}L" for _, low, high in ranges)
    )

"""Key-based deduplication and detection of new rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, broadcast, coalesce, col, expr, lit

from starmart.functions import ColumnOrName
from starmart.functions.bitmaps import bitmap_agg, bitmap_bucket, bitmap_contains
from starmart.operators.columns import drop_null_keys, union_all

# Maximum number of bits in the `split_by_keys` Bloom filter, which bounds its broadcast size.
BLOOM_FILTER_BITS = 2**27


def deduplicate_by_key(df: DataFrame, key: str, *order_by: ColumnOrName) -> DataFrame:
    """Keep the first row for each non-null key. Its nulls are never filled from duplicates.

    Spark applies the one-row-per-key limit both before and after the shuffle, so a hot key
    shuffles only one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return (
        drop_null_keys(df, key)
        .withColumn("_place", row_number)
        .filter("_place = 1")
        .drop("_place")
    )


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key contains no nulls and is not in `existing`."""
    return drop_null_keys(incoming, *keys).join(
        existing.select(*keys), list(keys), "left_anti"
    )


def build_new_id_bitmasks(
    incoming: DataFrame, existing: DataFrame, id_column: str
) -> DataFrame:
    """Encode the integer ids in `incoming` but not in `existing` as one `_mask` per `_block`.

    Together with `filter_by_bitmasks`, this replaces `filter_new_rows` for two very large tables
    that mostly overlap. Only bitmasks are shuffled, and the difference is usually small enough to
    broadcast.
    """
    ids = union_all(
        df.selectExpr(id_column, f"{is_stored} AS is_stored")
        for df, is_stored in ((incoming, False), (existing, True))
    )
    new_id_mask = bitmap_agg(id_column).bitwiseXOR(bitmap_agg(id_column, "is_stored"))
    masks = ids.groupBy(bitmap_bucket(id_column).alias("_block")).agg(
        new_id_mask.alias("_mask")
    )
    return masks.filter("_mask != 0")


def filter_by_bitmasks(df: DataFrame, masks: DataFrame, id_column: str) -> DataFrame:
    """Return the rows whose id is set in the `masks` from `build_new_id_bitmasks`."""
    join_condition = (bitmap_bucket(id_column) == masks["_block"]) & bitmap_contains(
        id_column, "_mask"
    )
    return df.join(masks, join_condition, "left_semi")


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches for `keys_df` and non-matches.

    Each key in `keys_df` sets one bit in a bounded-size Bloom filter. Consecutive integers set
    adjacent bits, and other key types are hashed. Collisions cause false positives, so the
    possible matches still need an exact join.
    """
    ((_, key_type),) = df.select(key).union(keys_df.select(key)).dtypes
    cast_key = f"CAST(`{key}` AS {key_type})"
    numeric_key = cast_key if key_type in ("int", "bigint") else f"xxhash64({cast_key})"
    bit_index = expr(f"coalesce(pmod({numeric_key}, {BLOOM_FILTER_BITS}), 0)")
    buckets = keys_df.withColumn("_bit", bit_index).groupBy(
        bitmap_bucket("_bit").alias("_block")
    )
    masks = broadcast(buckets.agg(coalesce(bitmap_agg("_bit"), lit(0)).alias("_mask")))
    is_set = (bitmap_bucket("_bit") == col("_block")) & bitmap_contains("_bit", "_mask")
    indexed_df = df.withColumn("_bit", bit_index)
    return tuple(
        indexed_df.join(masks, is_set, how).drop("_bit")
        for how in ("left_semi", "left_anti")
    )


def count_keys(df: DataFrame, key: str, *group_by: str) -> DataFrame:
    """Return the row count (`n_rows`) and exact distinct non-null key count (`n_keys`) by group."""
    if dict(df.dtypes)[key] not in ("int", "bigint"):
        count_exprs = ("count(*) AS n_rows", f"count(DISTINCT {key}) AS n_keys")
        return df.groupBy(*group_by).agg(*map(expr, count_exprs))
    bucket_counts = df.groupBy(*group_by, bitmap_bucket(key)).agg(
        expr("count(*) AS n_rows"), bit_count(bitmap_agg(key)).alias("n_keys")
    )
    sum_exprs = (f"coalesce(sum({name}), 0) AS {name}" for name in ("n_rows", "n_keys"))
    return bucket_counts.groupBy(*group_by).agg(*map(expr, sum_exprs))

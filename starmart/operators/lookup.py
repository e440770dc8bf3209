"""Dimension joins that handle data skew in large tables by salting hot keys."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from starmart.operators.sizing import get_target_partition_count, is_broadcastable

SAMPLE_FRACTION = 0.02

# A key is hot if it has at least this share of the rows and enough samples for a reliable
# estimate. Milder skew is left to Spark's adaptive query execution.
HOT_KEY_MIN_SHARE = 0.002
HOT_KEY_MIN_SAMPLES = 20

# Salts are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_TASK = 32


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Left-join `dimension` on `key`, salting hot keys to avoid skewed tasks.

    A dimension within Spark's broadcast threshold is simply broadcast. Otherwise hot keys,
    including null, are detected by sampling `df`, or `probe` if given: a cheaper table with a
    similar key distribution. Hot-key rows are salted by `salt_columns`, which should identify a
    row, and only their dimension rows are replicated per salt. The salt is a hash rather than a
    random number, so a retried task sends each row to the same partition.
    """
    return join_dimensions(df, {key: dimension}, salt_columns, probe)


def join_dimensions(
    df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    salt_columns: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Like `join_dimension`, for each join key and dimension in order, sampling only once."""
    hash_exprs = {
        key: _key_hash(df, dimension, key)
        for key, dimension in dimensions.items()
        if not is_broadcastable(dimension)
    }
    salt_counts = compute_hot_key_salts(df if probe is None else probe, hash_exprs)
    for key, dimension in dimensions.items():
        if not salt_counts.get(key):
            df = df.join(dimension, key, "left")
            continue
        map_entries = ", ".join(
            f"{key_hash}, {count}" for key_hash, count in salt_counts[key].items()
        )
        n_salts = f"coalesce(try_element_at(map({map_entries}), {hash_exprs[key]}), 1)"
        row_salt = expr(
            f"CAST(pmod(xxhash64({', '.join(salt_columns)}), {n_salts}) AS int)"
        )
        exploded_salts = expr(f"explode(sequence(0, {n_salts} - 1))")
        df = (
            df.withColumn("_salt", row_salt)
            .join(dimension.withColumn("_salt", exploded_salts), [key, "_salt"], "left")
            .drop("_salt")
        )
    return df


def compute_hot_key_salts(
    df: DataFrame, hash_exprs: Mapping[str, str]
) -> dict[str, dict[int, int]]:
    """For each key column, map hot-key hashes to salt counts proportional to their frequency.

    `hash_exprs` maps each column to its SQL hash expression. A column has at most
    1 / `HOT_KEY_MIN_SHARE` hot keys. They only affect partitioning, so query results do not depend
    on which rows are sampled.
    """
    if not hash_exprs:
        return {}
    explode_expr = (
        f"posexplode(array({', '.join(hash_exprs.values())})) AS (key_no, key_hash)"
    )
    hashes = df.sample(SAMPLE_FRACTION, seed=0).selectExpr(explode_expr)
    counts = hashes.groupingSets(
        [["key_no", "key_hash"], ["key_no"]], "key_no", "key_hash"
    ).count()
    top_counts = counts.orderBy(desc("count")).take(
        len(hash_exprs) * (round(1 / HOT_KEY_MIN_SHARE) + 1)
    )
    keys = list(hash_exprs)
    salt_counts = {key: {} for key in hash_exprs}
    for key_index, key_hash, n_samples in top_counts:
        share = n_samples / top_counts[0]["count"]
        if (
            key_hash is not None
            and n_samples >= HOT_KEY_MIN_SAMPLES
            and share >= HOT_KEY_MIN_SHARE
        ):
            n_salts = math.ceil(
                SALTS_PER_TASK * get_target_partition_count(df.sparkSession) * share
            )
            salt_counts[keys[key_index]][key_hash] = n_salts
    return salt_counts


def _key_hash(df: DataFrame, dimension: DataFrame, key: str) -> str:
    """Build SQL to hash `key` as a common type, since equal values hash differently by type."""
    ((_, common_type),) = df.select(key).union(dimension.select(key)).dtypes
    return f"hash(CAST(`{key}` AS {common_type}))"

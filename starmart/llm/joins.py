"""Bloom filter joins for wide rows and salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

# Maximum number of 64-bit words (one per row) in the Bloom filter, which caps its broadcast size.
FILTER_WORDS = 2**19
N_SALTS = 64


def bloom_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join wide rows to a materialized lookup table using null-safe equality.

    A fixed-size Bloom filter drops rows that cannot match, so only candidate rows are shuffled.
    If `lookup` has enough keys to saturate the filter, this degrades to an ordinary join.
    """
    candidates, _ = _split_by_bloom_filter(rows, lookup, keys)
    return _null_safe_join(candidates, lookup, keys, "inner")


def bloom_left_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join variant of `bloom_join`. Scans `rows` twice to avoid shuffling every row."""
    candidates, unmatched = _split_by_bloom_filter(rows, lookup, keys)
    return _null_safe_join(candidates, lookup, keys, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    *agg_exprs: str,
    having: str = "true",
    salt_by: str = "id",
) -> DataFrame:
    """Add per-group SQL aggregates to each row, keeping only groups that satisfy `having`.

    A window or plain join would send a whole group to one task. Instead, all rows are salted and
    each group's aggregates are replicated only for the salts present in that group. Spark may split
    the resulting partitions further.
    """
    salted = rows.withColumn(
        "_salt", expr(f"int(pmod(xxhash64({salt_by}), {N_SALTS}))")
    )
    aggregates = map(expr, (*agg_exprs, "bit_or(shiftleft(1L, _salt)) AS _salts"))
    explode_salts = f"explode(filter(sequence(0, {N_SALTS - 1}), salt -> bit_get(_salts, salt) = 1))"
    groups = salted.groupBy(key).agg(*aggregates).filter(having)
    joined = salted.join(
        groups.withColumn("_salt", expr(explode_salts)), [key, "_salt"]
    )
    return joined.drop("_salt", "_salts")


def _null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    renames = {key: f"_found_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in renames.items()]
    return rows.join(lookup.withColumnsRenamed(renames), conditions, how).drop(
        *renames.values()
    )


def _split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that may match `lookup` and those that definitely do not."""
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(f"{', '.join(keys)} must have the same type in both tables")
    word_index, mask = _bloom_word_and_mask(keys)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        probed.filter(cond).drop("_word", "_bits") for cond in (may_match, ~may_match)
    )


def _bloom_word_and_mask(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return the Bloom filter word index for a join key and the mask of its three bits."""
    key_hash = f"xxhash64({', '.join(keys)})"
    bits = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    return expr(f"pmod({key_hash}, {FILTER_WORDS})"), expr(" | ".join(bits))

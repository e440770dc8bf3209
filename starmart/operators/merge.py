"""Upserts of incoming rows into an existing table."""

from pyspark.sql import DataFrame

from starmart.operators.dedupe import split_by_keys

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def upsert(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Upsert `incoming` into `existing` on `key` and return the merged table.

    Both inputs must have one row per non-null key. Incoming values, including nulls, overwrite
    existing ones. Columns found only in `existing` are preserved, and are null in inserted rows.
    The `outcome` column marks each row as inserted, updated or unchanged.

    Only existing rows with a matching key are compared. A Bloom filter lets most of the others
    skip the shuffle. `incoming` is read several times, so it should be materialized.
    """
    update_columns = [name for name in existing.columns if name in incoming.columns]
    is_unchanged = " AND ".join(
        f"stored.{name} <=> incoming.{name}" for name in update_columns
    )
    value_exprs = (
        f"{'incoming' if name in update_columns else 'stored'}.{name}"
        for name in existing.columns
    )
    outcome_expr = f"""
        CASE WHEN stored.{key} IS NULL THEN '{INSERTED}'
             WHEN {is_unchanged} THEN '{UNCHANGED}'
             ELSE '{UPDATED}' END AS outcome"""
    keys = incoming.select(key)
    candidates, _ = split_by_keys(existing, keys, key)
    matched = candidates.join(keys, key, "left_semi").alias("stored")
    return get_untouched_rows(existing, incoming, key).unionByName(
        incoming.alias("incoming")
        .join(matched, key, "left")
        .selectExpr(*value_exprs, outcome_expr)
    )


def get_untouched_rows(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the existing rows whose key is not in `incoming`, with `outcome` set to unchanged."""
    keys = incoming.select(key)
    candidates, non_candidates = split_by_keys(existing, keys, key)
    unmatched = non_candidates.unionByName(candidates.join(keys, key, "left_anti"))
    return unmatched.selectExpr(*existing.columns, f"'{UNCHANGED}' AS outcome")

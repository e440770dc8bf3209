"""Synthetic documents and simple reference implementations shared across tests."""

import random

import pyarrow as pa

from tests.support.frames import make_df

DOCUMENTS_SCHEMA = {"doc_id": "bigint", "text": "string"}

# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "id",
    "doc",
    "score",
    "spans",
    "data",
    "size",
    "start",
    "n_tokens",
    "_word",
    "a.b",
)


def generate_text(seed, n_words, vocab_size=5000):
    """Generate text by sampling random words from a synthetic vocabulary."""
    rng = random.Random(seed)
    return " ".join(_word(rng.randrange(vocab_size)) for _ in range(n_words))


def make_df_with_collisions(spark, schema, rows, n_partitions=3):
    """Build a DataFrame with the columns of `schema` plus `COLLIDING_COLUMNS`."""
    extra_schema = {name: "string" for name in COLLIDING_COLUMNS if name not in schema}
    records = [
        dict(zip(schema, row)) | dict.fromkeys(extra_schema, "mine") for row in rows
    ]
    return make_df(spark, schema | extra_schema, records).repartition(n_partitions)


def make_documents(spark, rows):
    return make_df_with_collisions(spark, DOCUMENTS_SCHEMA, list(rows))


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def make_df_from_columns(spark, ddl, **columns):
    """Build a DataFrame from columns given as (values, Arrow type) pairs."""
    arrays = {
        name: pa.array(values, dtype) for name, (values, dtype) in columns.items()
    }
    return spark.createDataFrame(pa.table(arrays), ddl)


def _word(word_id):
    syllables = ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zü")
    return "".join(syllables[int(digit)] for digit in str(word_id))

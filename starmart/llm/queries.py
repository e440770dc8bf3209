"""Queries that run each corpus operator on a full table, given a session and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from starmart.llm import (
    bpe,
    embedding_dedup,
    mixing,
    near_dedup,
    quality,
    suffix_dedup,
    toxicity,
    warc,
)
from starmart.storage.location import Location
from starmart.storage.scratch import new_scratch_folder

VOCABULARY_FILE = "word_bpe_49k.json"

# The training mixture. Unlisted sources are web crawls.
MIXTURE_CONFIG = mixing.MixtureConfig(
    domain_of={
        **dict.fromkeys(("src1", "src2"), "wiki"),
        **dict.fromkeys(("src3", "src4", "src5"), "books"),
        **dict.fromkeys(("src6", "src7", "src8", "src9"), "news"),
    },
    domain_weights={"web": 50, "news": 20, "books": 15, "wiki": 15},
    language_weights={"en": 50, "de": 18, "fr": 18, "es": 14},
    max_epochs=2,
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the corpus directory."""
    return (Location(spark, str(sf_dir)) / f"{name}.parquet").read()


def load_corpus_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the corpus tokenizer from `tokenizer_dir`, falling back to `$TOKENIZER_DIR`."""
    return bpe.Tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, whose labels are never trained on."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, sf_dir, "labels").filter(~is_held_out())


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, sf_dir, "documents"), load_corpus_tokenizer()
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, connected component and whether it is kept."""
    return embedding_dedup.link_embeddings(
        read_table(spark, sf_dir, "embeddings")
    ).vectors


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and summarize each record."""
    chunks = warc.pages_to_chunks(read_table(spark, sf_dir, "pages"))
    archives = warc.write_archives(chunks, new_scratch_folder(spark, "archives"))
    return warc.describe_records(warc.read_archives(archives, with_data=False))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic spans."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.train_toxicity(docs, read_training_labels(spark, sf_dir))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        expr(
            "array_join(transform(spans, s -> concat(s.start, ':', s.end)), ',') AS spans"
        ),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document substring deduplication counts and a digest of the remaining text."""
    return suffix_dedup.remove_repeats(
        read_table(spark, sf_dir, "documents")
    ).selectExpr(
        "doc_id",
        "bigint(n_bytes) AS n_bytes",
        "bigint(n_bytes - length(kept)) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being good quality and whether it is kept.

    Documents have no URL, so `source` is used as the host and `lang` as the path.
    """
    docs = read_table(spark, sf_dir, "documents")
    model = quality.train_quality(docs, read_training_labels(spark, sf_dir))
    scores = quality.score_quality(docs, model, host=col("source"), path=col("lang"))
    is_kept = (col("score") >= quality.THRESHOLD).alias("kept")
    diagnostic_cols = "text_score", "host", "host_rate", "path", "path_rate"
    return scores.select("doc_id", "score", is_kept, *diagnostic_cols)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept."""
    return near_dedup.cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training mixture schedule, with one row per sampled document and epoch."""
    return mixing.build_mixture_schedule(
        read_table(spark, sf_dir, "documents"), MIXTURE_CONFIG
    )

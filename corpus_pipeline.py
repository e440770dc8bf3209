"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage consumes the full output of the previous stage. Stage outputs are written to Parquet and
read back, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from starmart.llm import bpe, mixing, near_dedup, secret_scan, toxicity
from starmart.llm.queries import (
    MIXTURE_CONFIG,
    load_corpus_tokenizer,
    read_table,
    read_training_labels,
)
from starmart.storage.scratch import new_scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in `sf_dir` and drop the documents it flags."""
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity(docs, read_training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document ID in each cluster."""
    return near_dedup.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`. No documents are dropped."""
    n_chars = coalesce(length("text").cast("bigint"), "n_chars")
    return secret_scan.redact_secrets(docs).withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample domains and languages to their target weights. Upsampling repeats rows."""
    return mixing.mix_sources(docs, MIXTURE_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and add a hash of the decoded text for verifying the token IDs."""
    passthrough_cols = ("doc_id", "lang", "source")
    return bpe.round_trip(docs, load_corpus_tokenizer(), passthrough_cols).selectExpr(
        *passthrough_cols,
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = (scratch_dir / name).write(stage(spark, docs, sf_dir))
    return docs

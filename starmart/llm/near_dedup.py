"""Cluster near-duplicate documents using MinHash LSH over bags (multisets) of word shingles.

Two documents are linked if the weighted Jaccard similarity of their shingle counts meets the
threshold, and clusters are the connected components. Every link is verified on the full texts.

1. Deduplicate documents with identical bags and split each BagMinHash signature into LSH bands.
2. Verify each bucket member against the bucket's pivot, its smallest id. This resolves nearly all
   buckets in linear time, even a skewed bucket that holds a third of the corpus.
3. Resolve buckets that still span several clusters with an exact, tiled pairwise comparison. Before
   tiling a large bucket, prune members with too many unique shingles to match any other, so
   documents that only share boilerplate are not compared with each other.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, expr, struct

from starmart.llm import bag_minhash
from starmart.llm.arrays import (
    count_distinct_per_list,
    get_lengths,
    to_list_array,
    hash_occurrences,
    lengths_to_offsets,
    lengths_to_parent_indices,
    salted_hash,
)
from starmart.llm.batches import iter_groups, map_column, map_texts, text_bytes
from starmart.llm.joins import bloom_left_join, bloom_join, with_group_aggregates
from starmart.llm.letters import CodePointBuffer
from starmart.llm.tiles import assign_blocks, replicate_to_tiles
from starmart.operators.components import connected_components
from starmart.operators.dedupe import deduplicate_by_key
from starmart.operators.lookup import join_dimension
from starmart.storage.scratch import materialize, stored_result

SIGNATURE_SLICE_BYTES = 2 * 2**20

# Above this many unresolved blocks, counting a bucket's shingles is cheaper than tiling it.
LARGE_BUCKET_BLOCKS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Words are split on whitespace and compared case-insensitively. A text shorter than
    `shingle_words` words forms a single shingle. With the default bands, the false negative rate
    is 1 in 20,000 for a pair exactly at the threshold and negligible at a similarity of 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 25
    band_rows: int = 5
    block_bytes: int = 2**18

    def sign(self, texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray, pa.Array]:
        """Return each text's 128-bit shingle bag digest, size in bytes and LSH buckets."""
        shingles, text_indices = CodePointBuffer(texts).shingles(self.shingle_words)
        digests = np.zeros((len(texts), 2), np.uint64)
        for half in range(2):
            np.add.at(digests[:, half], text_indices, salted_hash(shingles, half))
        n_hashes = self.n_bands * self.band_rows
        signatures = bag_minhash.compute_signatures(
            *count_distinct_per_list(shingles, text_indices), len(texts), n_hashes
        )
        buckets = (
            salted_hash(signatures, np.arange(n_hashes))
            .reshape(-1, self.band_rows)
            .sum(axis=1)
        )
        return (
            pa.array([digest.tobytes() for digest in digests]),
            get_lengths(texts) + 1,
            to_list_array(buckets.view(np.int64), np.full(len(texts), self.n_bands)),
        )

    def bags(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a distinct hash for each shingle occurrence in a text, and the count per text."""
        shingles, text_indices = CodePointBuffer(texts).shingles(self.shingle_words)
        distinct, _, counts = count_distinct_per_list(shingles, text_indices)
        return hash_occurrences(distinct, counts), np.bincount(
            text_indices, minlength=len(texts)
        )

    def suffices(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold, given two bags' intersection size and summed sizes."""
        return overlap / np.maximum(total_size - overlap, 1) >= self.threshold

    def verify(self, pairs: pa.StructArray) -> list[np.ndarray]:
        """Check whether the exact similarity of each text pair meets the threshold."""
        hashes, sizes = self.bags(
            [text for side in pairs.flatten() for text in side.to_pylist()]
        )
        _, pair_indices, counts = count_distinct_per_list(
            hashes, lengths_to_parent_indices(sizes) % len(pairs)
        )
        overlaps = np.bincount(pair_indices, counts - 1, len(pairs))
        return [self.suffices(overlaps, sizes.reshape(2, -1).sum(axis=0))]

    def join_classes(self, tiles: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield, per tile, only the links needed to merge clusters that have matching texts."""
        for tile in iter_groups(tiles, "tile"):
            old_ids = tile["class_id"].to_numpy()
            new_ids = self._merged_classes(
                old_ids.copy(), *self.bags(tile["text"].to_pylist())
            )
            yield pa.record_batch({"one": old_ids, "other": new_ids}).filter(
                old_ids != new_ids
            )

    def _merged_classes(
        self, cluster_ids: np.ndarray, hashes: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        _, codes, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        is_shared = counts[codes] > 1
        codes = codes[is_shared]
        text_indices = lengths_to_parent_indices(sizes)[is_shared]
        n_shared = np.bincount(text_indices, minlength=len(sizes))
        offsets = lengths_to_offsets(n_shared)
        # Skip the largest cluster: every cross-cluster link has an endpoint outside it.
        unique_ids, cluster_sizes = np.unique(cluster_ids, return_counts=True)
        outside_largest = cluster_ids != unique_ids[cluster_sizes.argmax()]
        for i in np.flatnonzero(
            outside_largest & self.suffices(n_shared, sizes + n_shared)
        ):
            in_text = np.zeros(len(counts), bool)
            in_text[codes[offsets[i] : offsets[i + 1]]] = True
            overlaps = np.bincount(text_indices[in_text[codes]], minlength=len(sizes))
            ids_to_merge = cluster_ids[self.suffices(overlaps, sizes + sizes[i])]
            ids_to_merge = np.append(ids_to_merge, cluster_ids[i])
            cluster_ids[np.isin(cluster_ids, ids_to_merge)] = ids_to_merge.min()
        return cluster_ids


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's integer `doc_id`, its cluster id (`class_id`) and a `kept` flag.

    A cluster's id is its smallest document id, and that document is kept. Texts with no words,
    including nulls, are duplicates of each other. Rows sharing an id count as one document and get
    the same result. Rows with a null id are never compared, have a null `class_id` and are kept.
    """
    members = _class_members(docs, config)
    ids = docs.selectExpr("doc_id", "bigint(doc_id) AS id").join(members, "id", "left")
    return ids.selectExpr(
        "doc_id",
        "coalesce(class_id, id) AS class_id",
        "coalesce(class_id = id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by `cluster_near_duplicates` unchanged, with one row per repeated id."""
    rows = docs.select(
        col("doc_id").cast("bigint").alias("id"), struct("*").alias("doc")
    )
    members = _class_members(docs, config)
    deduplicated = (
        bloom_left_join(rows, members, ["id"]).filter("class_id IS NULL").select("doc")
    )
    duplicate_ids = members.filter("class_id = id")
    if not duplicate_ids.isEmpty():
        duplicates_by_id = bloom_join(rows, duplicate_ids, ["id"]).groupBy("id")
        one_per_id = duplicates_by_id.agg(
            expr("min_by(doc, xxhash64(to_json(doc))) AS doc")
        )
        deduplicated = deduplicated.union(one_per_id.select("doc"))
    return deduplicated.select("doc.*")


@stored_result
def _class_members(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return `id` and `class_id` for non-representative cluster members and for duplicate ids."""
    texts = docs.select(col("doc_id").cast("bigint").alias("id"), "text").filter(
        "id IS NOT NULL"
    )
    output_types = {"bag": "binary", "size": "bigint", "buckets": "array<bigint>"}
    signatures = materialize(
        map_texts(texts, config.sign, output_types, ["id"], SIGNATURE_SLICE_BYTES),
        "signatures",
    )
    members = _find_bucket_members(signatures)
    member_texts = bloom_join(texts, members.select("id").distinct(), ["id"])
    candidates = materialize(
        member_texts.select("id", text_bytes().alias("text")), "candidate-texts"
    )
    clusters = connected_components(_find_pivot_links(members, candidates, config))
    remaining_links = _find_remaining_links(
        members, clusters.toDF("id", "class_id"), candidates, config
    )

    same_bag_links = _with_pivot(signatures, "bag").select("id", "pivot")
    links = materialize(
        clusters.union(remaining_links).union(same_bag_links).distinct(), "class-links"
    )
    clusters = connected_components(links).toDF("id", "class_id")
    duplicate_ids = (
        signatures.groupBy("id")
        .count()
        .filter("count > 1")
        .selectExpr("id", "id AS class_id")
    )
    return (
        clusters.union(duplicate_ids)
        .groupBy("id")
        .agg(F.min("class_id").alias("class_id"))
    )


def _find_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the distinct bags in each multi-member bucket `grp`, with its size `n` and `pivot`."""
    aggregates = (F.min(name).alias(name) for name in ("id", "size", "buckets"))
    entries = (
        signatures.groupBy("bag")
        .agg(*aggregates)
        .selectExpr("id", "size", "explode(buckets) AS grp")
    )
    return materialize(_with_pivot(entries, "grp"), "bucket-members")


def _with_pivot(df: DataFrame, key: str) -> DataFrame:
    return with_group_aggregates(
        df, key, "min(id) AS pivot", "count(*) AS n", having="n > 1"
    )


def _find_pivot_links(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify each bucket member against its pivots. The `pivot` join key can be heavily skewed."""
    pairs = members.filter("id != pivot").select("id", "pivot").distinct()
    pivots = texts.toDF("pivot", "pivot_text")
    text_pairs = join_dimension(
        pairs.join(texts, "id"), pivots, "pivot", ["id"], probe=members
    )
    input_col = struct("text", "pivot_text")
    output_types = {"linked": "boolean"}
    verified = map_column(
        text_pairs, input_col, config.verify, output_types, ["id", "pivot"]
    )
    return materialize(verified.filter("linked").select("id", "pivot"), "pivot-links")


def _find_remaining_links(
    members: DataFrame, clusters: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find cross-cluster links among the non-pivot members of each bucket."""
    clustered = (
        members.filter("n > 2 AND id != pivot")
        .join(clusters, "id", "left")
        .selectExpr("grp", "id", "size", "coalesce(class_id, id) AS class_id")
    )
    is_large_sql = f"sum(mass) - max(mass) > {LARGE_BUCKET_BLOCKS * config.block_bytes} AS is_crowded"
    aggregates = (
        "max(struct(mass, class_id)).class_id AS main",
        "count(*) AS n",
        is_large_sql,
    )
    cluster_stats = clustered.groupBy("grp", "class_id").agg(
        expr("sum(size) AS mass"), expr("bit_xor(xxhash64(id)) AS lineup")
    )
    buckets = cluster_stats.groupBy("grp").agg(
        bit_xor("lineup").alias("lineup"), *map(expr, aggregates)
    )
    # The same documents often collide in several bands. Deduplicate buckets to compare them once.
    unresolved_buckets = deduplicate_by_key(buckets.filter("n > 1"), "lineup", "grp")
    unresolved = clustered.join(unresolved_buckets, "grp").withColumn(
        "settled", expr("class_id = main")
    )
    unresolved = materialize(
        unresolved.drop("main", "n", "lineup"), "undecided-members"
    )

    large_bucket_members = unresolved.filter("is_crowded")
    if not large_bucket_members.isEmpty():
        isolated_ids = _find_isolated_docs(
            texts.join(large_bucket_members.select("id").distinct(), "id"), config
        )
        unresolved = unresolved.join(
            isolated_ids, expr("id = loner AND is_crowded"), "left_anti"
        )
    with_blocks = assign_blocks(unresolved, config.block_bytes)
    tiles = replicate_to_tiles(with_blocks.join(texts, "id")).select(
        "tile", "class_id", "text"
    )
    return tiles.mapInArrow(config.join_classes, "one bigint, other bigint")


def _find_isolated_docs(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return, as `loner`, the ids of texts that share too few shingles to match any other text."""

    def hash_shingles(batch: Sequence[bytes]) -> list[pa.Array]:
        hashes, sizes = config.bags(batch)
        return [to_list_array(hashes.view(np.int64), sizes)]

    bags = map_texts(texts, hash_shingles, {"items": "array<bigint>"}, ["id"])
    unique_shingles = (
        bags.selectExpr("id", "size(items) AS size", "explode(items) AS item")
        .groupBy("item")
        .agg(
            expr("count(*) AS n"), F.min("id").alias("id"), F.min("size").alias("size")
        )
        .filter("n = 1")
    )
    unique_counts = unique_shingles.groupBy("id", "size").count()
    isolated = unique_counts.filter(f"(size - count) / size < {config.threshold}D")
    duplicate_ids = texts.groupBy("id").count().filter("count > 1")
    return isolated.join(duplicate_ids, "id", "left_anti").selectExpr("id AS loner")

"""Exact substring deduplication of a corpus using a sharded suffix array.

A single suffix array would be many times the size of the corpus. Only suffixes with a long common
prefix need to be compared, so suffixes are partitioned by content:

1. For each window (the first `min_length` bytes of a suffix), select the position with the lowest
   hash as its minimizer. The window's core is the fixed-length substring starting there, sized to
   always fit in the window. Equal windows have equal cores. Adjacent windows usually share a
   minimizer and are grouped into one segment.
2. Drop segments with a unique core, as they cannot contain a repeated window. Identical segments
   are duplicates in full, so only one representative is processed further. Consecutive duplicates,
   such as a long run of one character, are collapsed before rows are emitted.
3. Shuffle the remaining segments by core. Sort each shard's suffixes with the difference-cover
   algorithm and compare adjacent prefixes byte by byte.
4. Re-segment hot cores, which are too frequent for one task, using longer cores. In the final round
   the core is the whole window, so its segments are identical and only need to be counted.

Identical segments are detected using 128 bits of hashes. All other steps are exact.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
)
from xxhash import xxh3_64_intdigest

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    mark_group_starts,
    get_lengths,
    lengths_to_offsets,
    find_true_runs,
)
from starmart.llm.batches import slice_batches, text_bytes, align_batches_to_groups
from starmart.llm.difference_cover import find_repeat_offsets
from starmart.llm.joins import bloom_left_join, bloom_join
from starmart.operators.columns import union_all
from starmart.operators.lookup import join_dimension
from starmart.storage.scratch import materialize, stored_result

MIN_LENGTH = 400
MAX_CORE_SEGMENTS = 256
SHARD_BYTES = 2**17
SEGMENTATION_SLICE_BYTES = 2**18
REFINEMENT = 12
MIN_CONSECUTIVE_REPEATS = 8

# Texts are keyed by id and content hash, to distinguish texts with null or duplicate ids.
_TEXT_KEY = ["doc_id", "text_hash"]
_SPAN_SCHEMA = "doc_id bigint, text_hash int, start int, size int"
_SEGMENT_SCHEMA = f"{_SPAN_SCHEMA}, core bigint, digest bigint"


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_core_segments: int = MAX_CORE_SEGMENTS,
) -> DataFrame:
    """Return each row's integer `doc_id`, `n_bytes`, removed `spans` and remaining `kept` bytes.

    A byte is removed if it is part of a substring of `min_length` UTF-8 bytes that also occurs at
    another position in any text. All occurrences are removed, including overlapping ones, and
    matches never cross text boundaries. Spans are maximal removed ranges, given as (start, end)
    byte offsets, and may split a character. Null, empty and short texts are unchanged. Duplicate
    rows lose their entire text unless it is too short. Null ids are treated like any other id.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_bytes().alias("data"))
    texts = texts.select("doc_id", F.hash("data").alias("text_hash"), "data")
    spans = _repeats(texts, min_length, max_core_segments)
    kept_bytes_sql = """binary(array_join(zip_with(
        concat(array(0), spans.end), concat(spans.start, array(length(data))),
        (low, high) -> string(substring(data, low + 1, high - low))), ''))"""
    return (
        bloom_left_join(texts, spans, _TEXT_KEY)
        .withColumn("spans", coalesce("spans", array()))
        .selectExpr(
            "doc_id", "length(data) AS n_bytes", "spans", f"{kept_bytes_sql} AS kept"
        )
    )


@stored_result
def _repeats(texts: DataFrame, min_length: int, max_core_segments: int) -> DataFrame:
    """Return the `spans` covered by repeated windows, for each text that has any."""
    fragments = texts.select(*_TEXT_KEY, lit(0).alias("start"), "data")
    span_dfs, reach = [], max(min_length // 3, 1)
    while True:
        segment_fn = partial(_split_into_segments, min_length=min_length, reach=reach)
        segments = materialize(
            fragments.mapInArrow(segment_fn, _SEGMENT_SCHEMA), "segments"
        )
        span_dfs.append(
            segments.filter("core IS NULL").select(*_TEXT_KEY, "start", "size")
        )
        shared_segments = _filter_shared_core_segments(
            segments.filter("core IS NOT NULL")
        )
        first_occurrence = F.min(struct(*_TEXT_KEY, "start", "size")).alias("place")
        variants = shared_segments.groupBy("core", "digest", "n_core").agg(
            count("*").alias("n"), first_occurrence
        )
        variants = materialize(variants, "variants")
        span_dfs.append(_find_duplicate_segment_spans(shared_segments, variants))

        candidates = _with_segment_bytes(
            variants.filter("n < n_core"), texts, max_core_segments
        )
        shards = (
            candidates.filter("NOT is_hot")
            .repartition("core")
            .sortWithinPartitions("core")
        )
        span_dfs.append(
            shards.mapInArrow(
                partial(_search_shards, min_length=min_length), _SPAN_SCHEMA
            )
        )
        fragments = candidates.filter("is_hot").select(*fragments.columns)
        if fragments.isEmpty():
            return _merge_spans(union_all(span_dfs))
        reach = max(reach // REFINEMENT, 1)


def _filter_shared_core_segments(segments: DataFrame) -> DataFrame:
    cores = (
        segments.groupBy("core").agg(count("*").alias("n_core")).filter("n_core > 1")
    )
    return materialize(
        bloom_join(segments, materialize(cores, "cores"), ["core"]), "shared-segments"
    )


def _find_duplicate_segment_spans(
    segments: DataFrame, variants: DataFrame
) -> DataFrame:
    """Return the spans of duplicate segments. The join may be heavily skewed toward one segment."""
    duplicates = variants.filter("n > 1").selectExpr("digest", "core AS repeated_core")
    joined = join_dimension(segments, duplicates, "digest", [*_TEXT_KEY, "start"])
    return joined.filter("repeated_core = core").select(*_TEXT_KEY, "start", "size")


def _with_segment_bytes(
    variants: DataFrame, texts: DataFrame, max_core_segments: int
) -> DataFrame:
    """Return one representative segment per variant, with its bytes as the last column."""
    is_hot = (col("n_core") > max_core_segments).alias("is_hot")
    segments_by_text = variants.groupBy("place.doc_id", "place.text_hash").agg(
        collect_list(struct("place.start", "place.size", "core", is_hot)).alias(
            "segments"
        )
    )
    extract_segments_sql = """inline(transform(segments,
        s -> struct(s.start, s.core, s.is_hot, substring(data, s.start + 1, s.size))))
        AS (start, core, is_hot, data)"""
    joined = bloom_join(
        texts, materialize(segments_by_text, "wanted-segments"), _TEXT_KEY
    )
    return materialize(
        joined.selectExpr(*_TEXT_KEY, extract_segments_sql), "undecided-segments"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `spans` array for each text."""
    text_window = Window.partitionBy(*_TEXT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("end", col("start") + col("size"))
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(text_window))
        .groupBy(*_TEXT_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*_TEXT_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _split_into_segments(
    batches: Iterable[pa.RecordBatch], min_length: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Group each fragment's windows by minimizer, chosen from a window's first `reach` bytes.

    For a periodic region, emit its first segment and one null-core row spanning the whole region.
    """
    for batch in slice_batches(batches, SEGMENTATION_SLICE_BYTES):
        fragments = batch["data"].to_pylist()
        buffer = b"".join([*fragments, bytes(reach + 8)])
        offsets = lengths_to_offsets(get_lengths(fragments))
        core_length = min_length - reach + 1
        minimizers = _find_minimizers(buffer, reach, min(core_length, 8))

        window_start_limits = np.maximum(offsets[1:] - min_length + 1, offsets[:-1])
        is_boundary = mark_group_starts(minimizers)
        is_boundary[offsets] = is_boundary[window_start_limits] = True
        boundaries = np.flatnonzero(is_boundary[: offsets[-1] + 1])
        parent_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        has_full_window = boundaries[:-1] < window_start_limits[parent_indices]
        starts = boundaries[:-1][has_full_window]
        parent_indices = parent_indices[has_full_window]
        ends = boundaries[1:][has_full_window] + min_length - 1

        is_repeat = _mark_consecutive_repeats(buffer, starts, ends, parent_indices)
        first_idx, last_idx = (bounds - 1 for bounds in find_true_runs(is_repeat))
        run_offsets = starts[first_idx] - offsets[parent_indices[first_idx]]
        nulls = pa.nulls(len(first_idx), pa.int64())
        periodic_spans = _to_document_spans(
            batch,
            parent_indices[first_idx],
            run_offsets,
            ends[last_idx] - starts[first_idx],
        )
        yield periodic_spans.append_column("core", nulls).append_column("digest", nulls)

        starts = starts[~is_repeat]
        ends = ends[~is_repeat]
        parent_indices = parent_indices[~is_repeat]
        cores = _hash_byte_ranges(
            buffer, minimizers[starts], minimizers[starts] + core_length, seed=0
        )
        digests = _hash_byte_ranges(buffer, starts, ends, seed=1)
        segments = _to_document_spans(
            batch, parent_indices, starts - offsets[parent_indices], ends - starts
        )
        yield segments.append_column("core", cores).append_column("digest", digests)


def _mark_consecutive_repeats(
    data: bytes, starts: np.ndarray, ends: np.ndarray, parent_indices: np.ndarray
) -> np.ndarray:
    """Flag segments equal to their predecessor. Only long runs of equal-sized segments are checked."""
    symbols = np.frombuffer(data, np.uint8)
    is_repeat = np.zeros(len(starts), bool)
    runs = np.column_stack(
        find_true_runs(~mark_group_starts(ends - starts, parent_indices))
    )
    for first, end in runs[runs[:, 1] - runs[:, 0] >= MIN_CONSECUTIVE_REPEATS]:
        low = starts[first]
        high = ends[end - 1]
        period = starts[first] - starts[first - 1]
        mismatches = low + np.flatnonzero(
            symbols[low:high] != symbols[low - period : high - period]
        )
        n_before_start, n_before_end = (
            np.searchsorted(mismatches, bounds[first:end]) for bounds in (starts, ends)
        )
        is_repeat[first:end] = n_before_start == n_before_end
    return is_repeat


def _find_minimizers(data: bytes, reach: int, ngram_size: int) -> np.ndarray:
    """For each offset, find the leftmost of the next `reach` positions with the lowest n-gram hash."""
    sort_keys = np.ndarray(len(data) - 7, "<u8", data, strides=1) << (
        64 - 8 * ngram_size
    )
    sort_keys *= GOLDEN_GAMMA
    sort_keys.view("<u4")[::2] = np.arange(len(sort_keys), dtype=np.uint32)
    window_size = 1
    while window_size < reach:
        step = min(window_size, reach - window_size)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        window_size = window_size + step
    return sort_keys.astype(np.uint32)


def _hash_byte_ranges(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> pa.Array:
    spans = zip(starts.tolist(), ends.tolist())
    hashes = [xxh3_64_intdigest(data[start:end], seed) for start, end in spans]
    return pa.array(np.array(hashes, np.uint64).view(np.int64))


def _search_shards(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for shard in align_batches_to_groups(slice_batches(batches, SHARD_BYTES), "core"):
        parent_indices, starts = find_repeat_offsets(
            shard["data"].to_pylist(), min_length
        )
        is_run_start = mark_group_starts(
            parent_indices, starts - np.arange(len(starts))
        )
        sizes = starts[np.roll(is_run_start, -1)] - starts[is_run_start] + min_length
        yield _to_document_spans(
            shard, parent_indices[is_run_start], starts[is_run_start], sizes
        )


def _to_document_spans(
    fragments: pa.RecordBatch,
    parent_indices: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
) -> pa.RecordBatch:
    """Convert fragment-relative spans to document-relative spans."""
    starts = pa.array(
        fragments["start"].to_numpy()[parent_indices] + offsets, pa.int32()
    )
    spans = (
        fragments.select(_TEXT_KEY).take(parent_indices).append_column("start", starts)
    )
    return spans.append_column("size", pa.array(sizes, pa.int32()))

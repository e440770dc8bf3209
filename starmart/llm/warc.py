"""Read and write WARC archives as DataFrames of payload chunks.

A record consists of one or more rows that share a `record_id` and are numbered by `chunk_no`, each
holding a bounded slice of the payload. The reader and writer stream these rows and update digests
incrementally, so neither buffers a whole record. Tasks access archives through `pyarrow.fs`, which
supports mounted disks, HDFS and object stores.
"""

import gzip
import io
import os
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.batches import slice_batches, text_bytes
from starmart.llm.joins import bloom_left_join
from starmart.llm.warc_files import read_records, write_record
from starmart.operators.columns import conform_to_schema, to_ddl
from starmart.operators.lookup import join_dimension
from starmart.operators.sizing import get_target_partition_count
from starmart.storage.location import Location
from starmart.storage.scratch import materialize

CHUNK_BYTES = 2**16
ARCHIVE_BYTES = 2**28
MIN_REVISIT_BYTES = 100
BATCH_BYTES = 2**22
BATCH_ROWS = 4096

CHUNK_SCHEMA = {
    "record_id": "string",
    "chunk_no": "int",
    "is_last": "boolean",
    "record_type": "string",
    "page_id": "bigint",
    "url": "string",
    "date": "string",
    "refers_to": "string",
    "declared_digest": "string",
    "payload_bytes": "bigint",
    "data": "binary",
}
READ_CHUNK_SCHEMA = CHUNK_SCHEMA | {"sha256_so_far": "string", "intact": "boolean"}


def pages_to_chunks(
    pages: DataFrame,
    fetched_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert each row of `page_id`, `url` and `html` to the chunks of one WARC record.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id
    becomes a response, and the rest become revisits that reference it and have no payload. Null
    html yields one empty chunk, and a null url is written as `about:blank`. Pages with a null id
    are always responses. Duplicate rows produce duplicate records.
    """
    payloads = pages.select(
        col("page_id").cast("bigint"), "url", text_bytes("html").alias("payload")
    ).withColumn("digest", sha2("payload", 256))
    record_hash = md5(to_json(struct("page_id", "url", "digest")))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records = payloads.withColumn("record_id", record_id)
    dedup_candidates = records.where(
        f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
    )
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    split_payload_sql = f"""transform(sequence(1, greatest(length(payload), 1), {chunk_bytes}),
        at -> substring(payload, at, {chunk_bytes}))"""
    records_with_headers = bloom_left_join(
        records, _select_revisits(dedup_candidates), ["record_id"]
    ).withColumns(
        {
            "record_type": expr("IF(refers_to IS NULL, 'response', 'revisit')"),
            "date": lit(date),
            "declared_digest": concat(lit("sha256:"), "digest"),
            "payload_bytes": length("payload"),
        }
    )
    chunks = records_with_headers.selectExpr(
        "*",
        f"posexplode(IF(refers_to IS NULL, {split_payload_sql}, array(X''))) AS (chunk_no, data)",
    )
    is_last_sql = (
        f"refers_to IS NOT NULL OR (chunk_no + 1L) * {chunk_bytes} >= payload_bytes"
    )
    return conform_to_schema(
        chunks.withColumn("is_last", expr(is_last_sql)), CHUNK_SCHEMA
    )


def write_archives(
    chunks: DataFrame, output_dir: Location, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write `.warc.gz` files to a new directory and return the `path` and `n_records` of each.

    A record's chunks must be contiguous and ordered within one partition, as `pages_to_chunks`
    produces them; the running digest verifies this. Files are written under a temporary name and
    renamed on completion. The result is also saved as `_manifest` and lists only files from
    committed task attempts.
    """
    output_path = output_dir.path

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve(output_path)
        file_system.create_dir(root)
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        for file_no, first_chunk in enumerate(rows):
            file_name = (
                f"part-{TaskContext.get().partitionId():06d}-{file_no:04d}.warc.gz"
            )
            temp_path = f"{root}/.{uuid.uuid4().hex}.open"
            n_records = 0
            with file_system.open_output_stream(temp_path, None, BATCH_BYTES) as file:
                while first_chunk is not None:
                    write_record(file, first_chunk, rows)
                    n_records += 1
                    first_chunk = (
                        next(rows, None) if file.tell() < archive_bytes else None
                    )
            file_system.move(temp_path, f"{root}/{file_name}")
            yield pa.record_batch(
                {"path": [f"{output_path}/{file_name}"], "n_records": [n_records]}
            )

    manifest = chunks.select(*CHUNK_SCHEMA).mapInArrow(
        write_partition, "path string, n_records bigint"
    )
    return (output_dir / "_manifest").write(manifest)


def list_archives(directory: Location) -> DataFrame:
    """Return each archive's `path` from the manifest, falling back to a recursive file listing."""
    if (directory / "_manifest").exists():
        return (directory / "_manifest").read().select("path")
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    return directory.spark.read.load(directory.path, "binaryFile", **options).select(
        "path"
    )


def read_archives(
    archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True
) -> DataFrame:
    """Read all records as chunks from the plain or gzipped archives listed in the `path` column.

    For HTTP messages, the payload is the body after the headers. `sha256_so_far` is the running
    payload digest through the current chunk. On a record's last chunk, `intact` indicates whether
    the payload matches the declared digest, if one can be checked. Truncated archives fail the job.
    """
    columns = {
        name: dtype
        for name, dtype in READ_CHUNK_SCHEMA.items()
        if with_data or name != "data"
    }
    schema = StructType.fromDDL(to_ddl(columns))
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for chunk in _read_file(path, chunk_bytes):
                buffer.append(chunk)
                n_bytes += len(chunk["data"])
                if n_bytes >= BATCH_BYTES or len(buffer) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    paths = archives.select("path").repartition(
        get_target_partition_count(archives.sparkSession), "path"
    )
    return paths.mapInArrow(read_partition, schema)


def describe_records(chunks: DataFrame) -> DataFrame:
    """Summarize `read_archives` output as one row per record, with its payload size and digest.

    Revisits inherit both values from the referenced response, whose page id is in `refers_to`. All
    three are null if that response is missing from the input.
    """
    records = materialize(chunks.where("is_last").drop("data"), "warc-records")
    payload_info = struct("page_id", "payload_bytes", "sha256_so_far")
    responses = (
        records.where("record_type != 'revisit'")
        .groupBy(col("record_id").alias("refers_to"))
        .agg(F.min(payload_info).alias("source"))
    )
    revisits = join_dimension(
        records.where("record_type = 'revisit'"), responses, "refers_to", ["page_id"]
    )
    non_revisits = records.where("NOT record_type <=> 'revisit'").withColumn(
        "source", payload_info
    )
    return non_revisits.unionByName(revisits).selectExpr(
        "page_id",
        "source.payload_bytes",
        "source.sha256_so_far AS payload_digest",
        "record_type",
        "IF(record_type = 'revisit', source.page_id, NULL) AS refers_to",
        "record_id",
        "url",
        "chunk_no + 1 AS n_chunks",
    )


def _select_revisits(records: DataFrame) -> DataFrame:
    """Return each revisit's `record_id`, with the original record's id in `refers_to`."""
    digests = materialize(
        records.select("digest", "page_id", "record_id"), "warc-digests"
    )
    originals = (
        digests.groupBy("digest")
        .agg(expr("min(struct(page_id, record_id)) AS original"), expr("count(*) AS n"))
        .where("n > 1")
    )
    joined = join_dimension(
        digests, materialize(originals, "warc-originals"), "digest", ["record_id"]
    )
    duplicates = joined.where("page_id > original.page_id")
    revisits = duplicates.selectExpr(
        "record_id", "original.record_id AS refers_to"
    ).distinct()
    return materialize(revisits, "warc-revisits")


def _read_file(path: str, chunk_bytes: int) -> Iterator[dict]:
    file_system, resolved_path = _resolve(path)
    with io.BufferedReader(
        file_system.open_input_stream(resolved_path, None), BATCH_BYTES
    ) as file:
        stream = gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file
        try:
            yield from read_records(stream, chunk_bytes)
        except (EOFError, ValueError) as error:
            raise ValueError(f"{path} is damaged: {error}") from error


def _resolve(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path for PyArrow. Spark paths are unescaped and may use `s3a` or no scheme."""
    scheme, has_scheme, rest = path.partition(":/")
    if not has_scheme:
        return FileSystem.from_uri(os.path.abspath(path))
    return FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:/{quote(rest, safe='/:@')}"
    )

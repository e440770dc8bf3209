import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.errors import PythonException

from starmart.llm import queries, warc
from tests.llm.support import generate_text, make_df_with_collisions
from tests.support.frames import collect_multiset

PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_summary(page_id, html, refers_to=None):
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        record_type,
        refers_to,
    )


def round_trip(spark, output_dir, rows, **options):
    chunks_df = warc.pages_to_chunks(
        make_df_with_collisions(spark, PAGES_SCHEMA, rows), chunk_bytes=1000
    )
    warc.write_archives(chunks_df, output_dir / "crawl", **options)
    return warc.read_archives(warc.list_archives(output_dir / "crawl"), chunk_bytes=700)


def test_duplicate_payloads_of_at_least_100_bytes_become_revisit_records(spark, folder):
    large = "é" * 50
    small = "x" * 99
    framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    pages = [(5, large, 2), (2, large), (9, large, 2), (9, large, 2), (None, large)]
    pages += [(3, small), (4, small), (6, None), (7, ""), (8, framing), (8, framing)]
    urls = {5: None, 8: "http://example.org/a b\r\nWARC-Type: revisit"}
    rows = [
        (page[0], urls.get(page[0], "http://example.org/ü"), page[1]) for page in pages
    ]
    summary_df = warc.describe_records(round_trip(spark, folder, rows))
    assert collect_multiset(summary_df, *SUMMARY_COLUMNS) == Counter(
        expected_summary(*page) for page in pages
    )


def test_long_payloads_stream_as_chunks_with_running_digests(spark, folder, tmp_path):
    texts = [
        generate_text(0, 60_000),
        "x" * 7000,
        *(generate_text(n, 40) for n in range(1, 7)),
    ]
    rows = [(n, "http://example.org", text) for n, text in enumerate(texts)]
    chunks = (
        round_trip(spark, folder, rows, archive_bytes=1).orderBy("chunk_no").collect()
    )
    payloads = [b""] * len(texts)
    for chunk in chunks:
        payloads[chunk.page_id] += chunk.data
        assert 0 < len(chunk.data) <= 700 and chunk.intact == (chunk.is_last or None)
        assert (
            chunk.sha256_so_far == hashlib.sha256(payloads[chunk.page_id]).hexdigest()
        )
    assert payloads == [text.encode() for text in texts]
    archives = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("crawl/*.warc.gz")
    ]
    assert len(archives) == len(texts) and all(
        archive.startswith(b"WARC/1.1\r\n") for archive in archives
    )


def test_empty_input_returns_no_records(spark, folder):
    assert warc.describe_records(round_trip(spark, folder, [])).count() == 0


def test_writer_raises_on_missing_chunk(spark, folder):
    chunks_df = warc.pages_to_chunks(
        make_df_with_collisions(spark, PAGES_SCHEMA, [(1, None, "abcdef")]),
        chunk_bytes=2,
    )
    with pytest.raises(PythonException, match="incomplete or out of order"):
        warc.write_archives(chunks_df.filter("chunk_no != 1"), folder / "crawl")


def make_external_record(record_id, payload, digest_input):
    digest = base64.b32encode(hashlib.sha1(digest_input).digest()).decode()
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:{record_id}>\r\n"
        f"WARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return header.encode() + payload + b"\r\n\r\n"


def test_reader_detects_corruption_in_external_archives(spark, folder, tmp_path):
    # Deliberately corrupt the second payload, then truncate the file.
    content = make_external_record("a", b"sound", b"sound") + make_external_record(
        "b", b"spoilt", b"sound"
    )
    (tmp_path / "other crawl.warc").write_bytes(content)
    chunks_df = warc.read_archives(warc.list_archives(folder))
    assert set(collect_multiset(chunks_df, "record_id", "intact")) == {
        ("<urn:a>", True),
        ("<urn:b>", False),
    }
    (tmp_path / "cut.warc").write_bytes(content[:-7])
    with pytest.raises(PythonException, match="cut.warc is damaged"):
        warc.read_archives(warc.list_archives(folder)).collect()


def test_round_trip_preserves_all_pages(spark, data_dir):
    pages = queries.read_table(spark, data_dir / "sf0.001", "pages").collect()
    summary_df = queries.archive_round_trip(spark, data_dir / "sf0.001")
    assert collect_multiset(summary_df, *SUMMARY_COLUMNS[:3]) == Counter(
        expected_summary(p.page_id, p.html)[:3] for p in pages
    )

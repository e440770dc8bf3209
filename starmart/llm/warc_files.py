"""Stream WARC records (ISO 28500) to and from an open file, one chunk at a time."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

COMPRESSION_LEVEL = 4
MAX_HEADER_BYTES = 2**20

# Maps chunk table columns to WARC headers. Page-ID is an extension field.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "declared_digest": "WARC-Payload-Digest",
    "page_id": "Page-ID",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_RECORD_END = b"\r\n\r\n"


def write_record(
    file: BinaryIO, first_chunk: dict, remaining_chunks: Iterator[dict]
) -> None:
    """Write a record as one gzip member, consuming `remaining_chunks` only until the record ends."""
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=31)
    digest = hashlib.sha256()
    chunk = first_chunk
    file.write(compressor.compress(_format_headers(first_chunk)))
    while chunk is not None:
        digest.update(chunk["data"])
        file.write(compressor.compress(chunk["data"]))
        chunk = None if chunk["is_last"] else next(remaining_chunks, None)
    if first_chunk["record_type"] != "revisit" and not _digest_matches(
        first_chunk["declared_digest"], digest
    ):
        raise ValueError(
            f"the chunks of {first_chunk['record_id']} are incomplete or out of order"
        )
    file.write(compressor.compress(_RECORD_END) + compressor.flush())


def read_records(file: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of all records in an uncompressed stream, raising on invalid framing."""
    while line := file.readline(MAX_HEADER_BYTES):
        if line.startswith(b"WARC/"):
            yield from _read_record(file, chunk_bytes)
        elif line.strip():
            raise ValueError(f"expected a WARC record but found {line[:40]!r}")


def _format_headers(chunk: dict) -> bytes:
    http_headers = _HTTP_HEADER_TEMPLATE.format(chunk["payload_bytes"])
    fields = {name: chunk[column] for column, name in HEADERS.items()}
    fields["WARC-Target-URI"] = quote(chunk["url"] or "about:blank", safe=punctuation)
    fields["Content-Type"] = "application/http; msgtype=response"
    if chunk["record_type"] == "revisit":
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "Content-Length": len(http_headers),
        }
    else:
        fields["Content-Length"] = len(http_headers) + chunk["payload_bytes"]
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n{http_headers}".encode()


def _read_record(file: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    fields = _parse_headers(_read_headers(file, MAX_HEADER_BYTES))
    record = {column: fields.get(name.lower()) for column, name in HEADERS.items()}
    if not fields.get("content-length", "").isdigit():
        raise ValueError(f"{record['record_id']} does not state its length")
    size = int(fields["content-length"])
    if fields.get("content-type", "").startswith("application/http"):
        size -= len(_read_headers(file, min(size, MAX_HEADER_BYTES)))
    record |= {
        "payload_bytes": size,
        "page_id": record["page_id"] and int(record["page_id"]),
    }

    declared_digest = (
        record["declared_digest"] if record["record_type"] != "revisit" else None
    )
    algorithm = (declared_digest or "").partition(":")[0].lower()
    hash_names = {"sha256", algorithm} & {"md5", "sha1", "sha256", "sha512"}
    digests = {name: hashlib.new(name) for name in hash_names}
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        read_size = min(chunk_bytes, size - start)
        if len(data := file.read(read_size)) < read_size:
            raise ValueError(f"{record['record_id']} is cut off")
        for digest in digests.values():
            digest.update(data)
        is_last = start + read_size == size
        can_verify = is_last and algorithm in digests
        yield record | {
            "chunk_no": chunk_no,
            "is_last": is_last,
            "data": data,
            "sha256_so_far": digests["sha256"].hexdigest(),
            "intact": (
                _digest_matches(declared_digest, digests[algorithm])
                if can_verify
                else None
            ),
        }


def _read_headers(file: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, consuming at most `max_bytes` bytes."""
    raw_headers = bytearray()
    while line := file.readline(max_bytes - len(raw_headers)):
        raw_headers += line
        if not line.strip(b"\r\n"):
            break
    return raw_headers


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    return {name.lower(): value.strip() for name, _, value in pairs}


def _digest_matches(declared_digest: str, digest) -> bool:
    """Check whether an `algorithm:value` digest, in hex or Base32, matches the computed digest."""
    value = declared_digest.partition(":")[2].rstrip("=").upper()
    return value == digest.hexdigest().upper() or (
        value == base64.b32encode(digest.digest()).decode().rstrip("=")
    )

"""WARC 1.1 support: a writer that deduplicates payloads, and a splittable reader.

An archive is a sequence of gzip members, one per record, with no index. The reader assigns each
task a byte range. The task scans for the gzip magic bytes and validates each candidate by decoding
it. Starting from the first valid member, it reads every record that starts within its range.
"""

from __future__ import annotations

import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from functools import partial
from itertools import chain
from typing import Any, BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.llm.corpus import compute_num_groups
from tallyworks.llm.files import create_output_dir, create_file, open_file
from tallyworks.llm.texts import rebatch_by_bytes
from tallyworks.operators.joins import join_salted
from tallyworks.workspace import materialize_table, scratch_folder

ARCHIVES_SCHEMA = "path string, n_records bigint, n_bytes bigint"
RECORDS_SCHEMA = """
    path string, offset bigint, record_type string, record_id string, page_id bigint, url string,
    date string, refers_to bigint, payload binary, payload_bytes bigint, payload_digest string
"""

GZIP_MAGIC = b"\x1f\x8b\x08"
WARC_MAGIC = b"WARC/"
GZIP_WBITS = zlib.MAX_WBITS | 16
BLANK_LINE = b"\r\n\r\n"
PAGE_URN_PREFIX = "urn:tallyworks:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maximum number of payload bytes that deflate stores verbatim before inserting a block header.
STORED_BLOCK_BYTES = 65_535

READ_BYTES = 8 << 10
BUFFER_BYTES = 1 << 20
RANGES_PER_TASK = 50


class GzipMember(NamedTuple):
    """A decoded WARC record with the start and end offsets of its gzip member."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


def write_warc(
    pages: DataFrame,
    output_dir: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    compression_level: int = 4,
) -> DataFrame:
    """Write ``page_id, url, html`` rows as WARC and return ``path, n_records, n_bytes`` per file.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets
    a response record and the rest get revisit records. All other pages are written as responses.
    ``date`` is the capture timestamp, and ``output_dir`` must be new or empty.

    Null HTML becomes an empty payload, and a missing URL falls back to the record id. Whitespace
    in URLs is percent-encoded. A page with a null id is always a response and never the target of
    a revisit. Duplicate rows produce duplicate records, and an empty input produces no files.
    """
    spark = pages.sparkSession
    write_partition = partial(
        _write_archive, create_output_dir(spark, output_dir), date, compression_level
    )
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    payloads_df = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    with scratch_folder(spark) as scratch:
        dedup_candidates_df = payloads_df.where(
            F.octet_length("payload") >= min_revisit_bytes
        )
        digests_df = materialize_table(
            dedup_candidates_df.where("page_id is not null").drop("payload"), scratch
        )
        revisits_df = materialize_table(_find_revisits(digests_df), scratch)
        records_df = payloads_df.join(revisits_df, ["page_id", "digest"], "left")
        return materialize_table(
            records_df.mapInArrow(write_partition, ARCHIVES_SCHEMA)
        )


def read_warc(spark: SparkSession, path: str, split_bytes: int = 8 << 20) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` in splits of ``split_bytes``, one row per record.

    ``payload`` is the record's content without its HTTP headers. ``payload_bytes`` and the SHA-256
    ``payload_digest`` are computed from it. A revisit has a null payload and reports the original's
    size and digest. ``page_id`` and ``refers_to`` are null for archives from other writers. A
    corrupt record raises an error with its path and offset rather than being silently dropped.
    """
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    ranges_df = files_df.where("length > 0").select(
        "path", F.explode(starts).alias("start")
    )
    read_partition = partial(
        _read_ranges, split_bytes, to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))
    )
    n_tasks = compute_num_groups(spark, ranges_df.count(), RANGES_PER_TASK)
    return ranges_df.repartition(n_tasks).mapInArrow(read_partition, RECORDS_SCHEMA)


def _find_revisits(digests_df: DataFrame) -> DataFrame:
    originals_df = (
        digests_df.groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
        )
        .where("n > 1")
    )
    duplicates_df = join_salted(
        digests_df.drop("url"), originals_df, ["digest"], spread_by=["page_id"]
    )
    return (
        duplicates_df.where("page_id > original.page_id")
        .select("page_id", "digest", "original.page_id", "original.url")
        .toDF("page_id", "digest", "refers_to", "refers_to_url")
        .distinct()
    )


def _write_archive(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in rebatch_by_bytes(batches, "payload")
    )
    if (first_page := next(pages, None)) is None:
        return
    path = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
    archive_stats = {"path": path, "n_records": 0, "n_bytes": 0}
    with create_file(path) as file:
        for page in chain([first_page], pages):
            archive_stats["n_bytes"] += file.write(
                zlib.compress(_serialize_record(page, date), level, GZIP_WBITS)
            )
            archive_stats["n_records"] += 1
    yield pa.RecordBatch.from_pylist([archive_stats])


def _serialize_record(page: Mapping[str, Any], date: str) -> bytes:
    urn_suffix = (
        f"sha256-{page['digest']}" if page["page_id"] is None else page["page_id"]
    )
    urn = f"{PAGE_URN_PREFIX}{urn_suffix}"
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"] or urn),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers)
    if page["refers_to"] is None:
        block += page["payload"]
    else:
        original_urn = f"{PAGE_URN_PREFIX}{page['refers_to']}"
        warc_headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original_urn}>",
            "WARC-Refers-To-Target-URI": _escape_uri(
                page["refers_to_url"] or original_urn
            ),
            "WARC-Refers-To-Date": date,
        }
    return (
        _format_headers("WARC/1.1", warc_headers | {"Content-Length": len(block)})
        + block
        + BLANK_LINE
    )


def _escape_uri(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _format_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    header_bytes, _, body = message.partition(BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    parts = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in parts}, body


def _read_ranges(
    split_bytes: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        path, start = split["path"], split["start"]
        rows, buffered_bytes = [], 0
        with io.BufferedReader(open_file(path), BUFFER_BYTES) as file:
            for member in iter_members_in_range(file, start, start + split_bytes, path):
                rows.append(_row(path, member))
                buffered_bytes += len(member.block) + member.end - member.start
                if buffered_bytes >= BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def iter_members_in_range(
    file: BinaryIO, start: int, end: int, name: str
) -> Iterator[GzipMember]:
    """Yield the records whose gzip member starts in the byte range ``[start, end)``.

    The following member is validated with the same check the next range uses to find its first
    member. Anything that range would skip as a false positive is thus reported here as corrupt.
    """
    size = file.seek(0, io.SEEK_END)
    valid_offsets = (
        pos
        for pos in _find_magic_offsets(file, start, end)
        if _is_valid_member_chain(file, pos, size)
    )
    offset = next(valid_offsets, None) if start else 0
    if offset is None:
        return
    while offset < min(end, size) and (member := _decode_member(file, offset)):
        yield member
        offset = member.end
    if not _is_valid_member_chain(file, offset, size):
        raise ValueError(
            f"{name} has a damaged record at or shortly after byte {offset}"
        )


def _find_magic_offsets(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    for window_start in range(start, end, READ_BYTES):
        file.seek(window_start)
        window = file.read(min(READ_BYTES, end - window_start) + len(GZIP_MAGIC) - 1)
        if not window:
            return
        yield from (
            window_start + match.start() for match in re.finditer(GZIP_MAGIC, window)
        )


def _is_valid_member_chain(file: BinaryIO, offset: int, size: int) -> bool:
    """Check that consecutive valid members from ``offset`` exceed one stored block or reach EOF.

    An archive nested in a payload can expose its own members, but only within one stored block.
    """
    target_offset = min(offset + STORED_BLOCK_BYTES + 1, size)
    while offset < target_offset and (member := _decode_member(file, offset)):
        offset = member.end
    return offset >= target_offset


def _decode_member(file: BinaryIO, offset: int) -> GzipMember | None:
    """Decode the record at ``offset``; return ``None`` on an invalid header, length or checksum.

    The WARC header is checked first, so false positives are rejected without full decompression.
    """
    file.seek(offset)
    decompressor = zlib.decompressobj(GZIP_WBITS)
    record = bytearray()
    chunks = _inflate(file, decompressor)
    for chunk in chunks:
        record += chunk
        if not WARC_MAGIC.startswith(record[: len(WARC_MAGIC)]):
            return None
        if BLANK_LINE in record:
            break
    headers, body = _parse_headers(record)
    if (length := _parse_content_length(headers)) is None:
        return None

    for chunk in chunks:
        body += chunk
        if len(body) > length + len(BLANK_LINE):
            return None
    if not decompressor.eof or body[length:] != BLANK_LINE:
        return None
    return GzipMember(
        offset,
        file.tell() - len(decompressor.unused_data),
        headers,
        bytes(body[:length]),
    )


def _inflate(file: BinaryIO, decompressor: Any) -> Iterator[bytes]:
    """Yield a member's decompressed chunks, stopping before ``decompressor.eof`` if it's invalid."""
    with suppress(zlib.error):
        while not decompressor.eof and (compressed := file.read(READ_BYTES)):
            yield decompressor.decompress(compressed)


def _row(path: str, member: GzipMember) -> dict[str, Any]:
    warc_headers = member.fields
    is_http = warc_headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _parse_headers(member.block) if is_http else ({}, member.block)
    )
    if warc_headers.get("warc-type") == "revisit":
        digest_match = re.fullmatch(
            "sha256:([0-9a-f]{64})", warc_headers.get("warc-payload-digest", "")
        )
        payload = None
        length = _parse_content_length(http_headers)
        digest = digest_match and digest_match[1]
    else:
        length = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    return {
        "path": path,
        "offset": member.start,
        "record_type": warc_headers.get("warc-type"),
        "record_id": warc_headers.get("warc-record-id"),
        "page_id": _parse_page_id(warc_headers.get("warc-record-id", "")),
        "url": warc_headers.get("warc-target-uri"),
        "date": warc_headers.get("warc-date"),
        "refers_to": _parse_page_id(warc_headers.get("warc-refers-to", "")),
        "payload": payload,
        "payload_bytes": length,
        "payload_digest": digest,
    }


def _parse_content_length(headers: Mapping[str, str]) -> int | None:
    raw_length = headers.get("content-length", "")
    return int(raw_length) if raw_length.isdecimal() else None


def _parse_page_id(record_id: str) -> int | None:
    match = re.fullmatch(rf"<{PAGE_URN_PREFIX}(-?\d+)>", record_id)
    return int(match[1]) if match else None

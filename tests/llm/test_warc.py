"""WARC read and write tests. All pages are synthetic; some archives are deliberately corrupted."""

import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyworks.llm.files import create_file
from tallyworks.llm.warc import iter_members_in_range, read_warc, write_warc
from tests.comparison import assert_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, prose

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_gzip_member(payload, level=6, kind="resource"):
    header = (
        f"WARC/1.0\r\nwarc-type: {kind}\r\nContent-Length:\r\n {len(payload)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


def read_blocks_by_split(archive, split_bytes):
    return [
        member.block
        for start in range(0, len(archive), split_bytes)
        for member in iter_members_in_range(
            io.BytesIO(archive), start, start + split_bytes, "archive"
        )
    ]


def test_edge_case_pages_round_trip_with_small_splits(spark, table, tmp_path):
    rows = [
        (n, f"http://example.test/{n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (50, "a b\r\nContent-Length: 0", "\r\n\r\nWARC/1.1\r\n"),
        (-1, None, "x"),
    ] * 2
    rows += [(None, "", None)]
    pages = table(rows, PAGES_SCHEMA).withColumns(
        dict.fromkeys(["payload", "digest", "n"], F.lit(1))
    )
    archives = write_warc(pages.repartition(2), f"{tmp_path}/a b%20c").collect()
    assert sum(archive.n_records for archive in archives) == len(rows)

    records = read_warc(spark, f"{tmp_path}/a b%20c", split_bytes=50_000)
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    assert_rows(
        records.select("page_id", "payload", "payload_bytes", "payload_digest"),
        [
            (page_id, data, len(data), hashlib.sha256(data).hexdigest())
            for page_id, data in payloads
        ],
    )
    assert (
        records.filter("page_id = 50").first().url == "a%20b%0D%0AContent-Length:%200"
    )
    for file in (tmp_path / "a b%20c").iterdir():
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: response"
        )


def test_only_large_duplicate_payloads_become_revisit_records(spark, table, tmp_path):
    large, small = "é" * 50, "e" * 99
    rows = [(n, None, large) for n in [*range(60, 2, -1), 3, 4, None]]
    write_warc(
        table([*rows, (1, None, small), (2, None, small)], PAGES_SCHEMA),
        f"{tmp_path}/out",
    )
    revisits = [(n, "revisit", 3, 100) for n in [4, *range(4, 61)]]
    responses = [(n, "response", None, 100) for n in (3, 3, None)]
    records = read_warc(spark, f"{tmp_path}/out")
    assert_rows(
        records.select("page_id", "record_type", "refers_to", "payload_bytes"),
        [*revisits, *responses, (1, "response", None, 99), (2, "response", None, 99)],
    )
    assert records.select("payload_digest").distinct().count() == 2


@pytest.mark.parametrize("split", [1, 2, 3, 97, 10_000])
def test_each_record_belongs_to_exactly_one_split(split):
    payloads = [b"", b"\x1f\x8b\x08" * 5, prose(1, 40).encode(), b"\r\n\r\n"]
    archive = b"".join(
        make_gzip_member(payload, level) for level in (0, 6) for payload in payloads
    )
    assert read_blocks_by_split(archive, split) == payloads * 2


@pytest.mark.parametrize("n_inner", [1, 3, 400])
def test_nested_archive_is_not_parsed_as_records(n_inner):
    inner = b"".join(
        make_gzip_member(random.Random(n).randbytes(300)) for n in range(n_inner)
    )
    archive = (
        make_gzip_member(b"first")
        + make_gzip_member(inner, level=0)
        + make_gzip_member(b"last")
        + make_gzip_member(inner, level=0)
    )
    assert read_blocks_by_split(archive, len(archive) // 40) == [
        b"first",
        inner,
        b"last",
        inner,
    ]


@pytest.mark.parametrize("split", [150, 30_000, 10**6])
@pytest.mark.parametrize("place", [0, 40_000, 100_000, -5])
def test_detects_corruption_at_any_offset(split, place):
    archive = bytearray().join(
        make_gzip_member(random.Random(n).randbytes(5_000)) for n in range(30)
    )
    archive[place] ^= 0xFF
    with pytest.raises(ValueError, match="damaged"):
        read_blocks_by_split(bytes(archive), split)


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "x.warc.gz").write_bytes(
        make_gzip_member(b"about", kind="warcinfo") + make_gzip_member(b"data")
    )
    (tmp_path / "empty.warc.gz").touch()
    records = read_warc(spark, str(tmp_path)).select(
        "record_type", "page_id", "payload"
    )
    assert_rows(records, [("warcinfo", None, b"about"), ("resource", None, b"data")])


def test_handles_empty_table_and_rejects_existing_output(spark, table, tmp_path):
    assert write_warc(table([], PAGES_SCHEMA), f"{tmp_path}/out").isEmpty()
    assert read_warc(spark, f"{tmp_path}/out").isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(table([], PAGES_SCHEMA), str(tmp_path))


def test_create_file_is_atomic_and_idempotent(tmp_path):
    with pytest.raises(InterruptedError), create_file(f"file:{tmp_path}/part") as file:
        file.write(b"half")
        raise InterruptedError
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        with create_file(f"file:{tmp_path}/part") as file:
            file.write(b"whole")
    assert list(map(Path.read_bytes, tmp_path.iterdir())) == [b"whole"]

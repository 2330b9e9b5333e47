"""Tests for reading WARC archives. All archives, including the corrupt ones, are synthetic."""

import gzip
import random

from tonescale.llm.archives import read_archives
from tonescale.llm.jobs import restored_pages
from tonescale.llm.runtime import setting

RECORD_TERMINATOR = b"\r\n\r\n"


def record(
    block: bytes,
    kind: str = "response",
    day: int = 1,
    url: str = "http://a.example/WARC/",
) -> bytes:
    header = (
        f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{day}>\r\nWARC-Target-URI: {url}\r\n"
        f"WARC-Date: 2024-01-{day:02}T00:00:00Z\r\nContent-Length: {len(block)}"
    )
    return header.encode() + RECORD_TERMINATOR + block


def test_records_round_trip_byte_for_byte(spark, tmp_path):
    noise = random.Random(0).randbytes(300_000)
    blocks = [
        b"",
        b"WARC/",
        noise,
        (RECORD_TERMINATOR + record(noise[:5000])) * 20,
        *[b"same" + RECORD_TERMINATOR] * 300,
    ]
    records = list(map(record, blocks))
    bad_length_record = (
        b"WARC/1.0\r\nContent-Length: many" + RECORD_TERMINATOR + b"text"
    )
    files = {
        "plain.warc": (b"".join(raw + RECORD_TERMINATOR for raw in records), records),
        "members.warc.gz": (
            b"".join(gzip.compress(raw + RECORD_TERMINATOR) for raw in records),
            records,
        ),
        "cut.warc": (
            records[0] + RECORD_TERMINATOR + records[2][:-9],
            [records[0], records[2][:-9]],
        ),
        "untidy.warc": (
            b"junk" + bad_length_record + records[1] + b"junk",
            [bad_length_record, records[1]],
        ),
        "empty.warc": (b"", []),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        actual = read_archives(spark, str(tmp_path)).collect()
    assert sorted((row.file.rsplit("/")[-1], row.record) for row in actual) == sorted(
        (name, raw) for name, (_, expected) in files.items() for raw in expected
    )


def test_empty_directory_returns_no_records(spark, tmp_path):
    assert read_archives(spark, str(tmp_path)).count() == 0


def test_restores_revisit_from_earlier_archive(spark, tmp_path):
    payload = bytes(range(256))
    records_by_crawl = {
        "first": record(b'HTTP/1.1 200 OK\r\nETag: "a"' + RECORD_TERMINATOR + payload),
        "second": record(
            b'HTTP/1.1 304 Not Modified\r\nETag: "a"' + RECORD_TERMINATOR, "revisit", 2
        ),
    }
    for name, raw in records_by_crawl.items():
        (tmp_path / "crawl" / name).mkdir(parents=True)
        (tmp_path / "crawl" / name / "part.warc.gz").write_bytes(
            gzip.compress(raw + RECORD_TERMINATOR)
        )
    restored_df = restored_pages(spark, str(tmp_path)).select(
        "record_id", "original_id", "outcome", "payload"
    )
    assert restored_df.collect() == [("<urn:2>", "<urn:1>", "resolved", payload)]

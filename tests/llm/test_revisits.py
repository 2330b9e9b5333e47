"""Tests for resolving WARC revisit records. All crawl records are synthetic."""

import random
from datetime import datetime, timedelta

from pyspark.sql.functions import col

from tests.llm.support import table
from tests.support import collect_sorted_rows
from tonescale.execution import create_local_df
from tonescale.llm.revisits import resolve_revisits
from tonescale.llm.runtime import setting
from tonescale.llm.warc import canonicalize_url

START = datetime(2024, 1, 1)
NOT_MODIFIED_PROFILE = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def record(
    warc_type, record_id, url, seconds, status, headers=(), payload=b"", fields=()
):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + payload
        if status
        else b""
    )
    date = (
        "unknown"
        if seconds is None
        else f"{(START + timedelta(seconds=seconds)).isoformat()}Z"
    )
    warc_headers = [
        f"WARC-Type: {warc_type}",
        f"warc-record-id: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}",
    ]
    lines = [
        "WARC/1.1",
        *warc_headers,
        *fields,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def response(record_id, url, seconds, headers=(), payload=b"", status=200, fields=()):
    return record("response", record_id, url, seconds, status, headers, payload, fields)


def revisit(record_id, url, seconds, headers=(), status=304):
    return record(
        "revisit",
        record_id,
        url,
        seconds,
        status,
        headers,
        fields=[NOT_MODIFIED_PROFILE],
    )


def resolve_records(spark, records):
    return resolve_revisits(table(spark, [(raw,) for raw in records], "record binary"))


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTP://User:pw@Example.COM:80?b=2&utm_source=x&a=1#top": "http://example.com/?a=1&b=2",
        " https://example.com:443/A/b/?gclid=1 ": "https://example.com/A/b/",
        "https://example.com:80/x#y?z": "https://example.com:80/x",
        "http://example.com:8080/a@b?": "http://example.com:8080/a@b",
        "not a\nreal\nurl": None,
        "": None,
        None: None,
    }
    urls_df = create_local_df(spark, [(url,) for url in expected], "url string")
    assert (
        dict(urls_df.select("url", canonicalize_url(col("url"))).collect()) == expected
    )


def test_revisit_resolves_to_latest_earlier_response_across_partitions(spark):
    rng = random.Random(0)
    urls = ["http://hot.example/"] * 20 + [f"http://example.com/{n}" for n in range(10)]
    events = [
        (rng.random() < 0.03, rng.choice(urls), rng.randrange(60), f"id{n}")
        for n in range(900)
    ]
    events += [(False, urls[0], 99, f"late{n}") for n in range(600)]
    records = [
        (
            response(record_id, url, seconds, payload=record_id.encode())
            if is_response
            else revisit(record_id, url.upper(), seconds)
        )
        for is_response, url, seconds, record_id in events
    ]
    expected = []
    for is_response, url, seconds, record_id in events:
        earlier = [
            event[2:]
            for event in events
            if event[:2] == (True, url) and event[2] < seconds
        ]
        if not is_response:
            expected.append(
                (record_id, max(earlier)[1], max(earlier)[1].encode())
                if earlier
                else (record_id, None, None)
            )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        resolved_df = resolve_records(spark, records)
    assert collect_sorted_rows(
        resolved_df.select("record_id", "original_id", "payload")
    ) == sorted(expected)


def test_etag_and_last_modified_determine_outcome(spark):
    old = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
    new = "Last-Modified: Tue, 02 Jan 2024 00:00:00 GMT"
    cases = [
        (['ETag: "a"'], ['etag:"a" '], "resolved"),
        (['ETag: "a"'], ['ETag: W/"a"'], "resolved"),
        (['ETag: W/"a"'], ['ETag: W/"a"'], "resolved"),
        (['ETag: W/"a"'], ['ETag: "a"'], "changed"),
        (['ETag: "a"', old], ['ETag: "b"', old], "changed"),
        (['ETag: "a"', old], ['ETag: "a"', new], "resolved"),
        (['ETag: "a"', old], [old], "resolved"),
        ([old], [new], "changed"),
        ([old], ['ETag: "a"'], "unverified"),
        ([old], [], "unverified"),
        ([], [], "resolved"),
    ]
    records = []
    for n, (original_headers, revisit_headers, _) in enumerate(cases):
        url = f"http://a.example/{n}"
        records += [
            response("full", url, 1, original_headers),
            revisit(f"{n:02}", url, 2, revisit_headers),
        ]
    actual = resolve_records(spark, records).orderBy("record_id").collect()
    assert [row.outcome for row in actual] == [case[2] for case in cases]
    assert all(
        (row.payload is None) == (row.headers is None) == (row.outcome != "resolved")
        for row in actual
    )


def test_merges_allowed_headers_and_preserves_payload(spark):
    payload = b"\xff\x00\r\n\r\nnot text" * 100_000
    original_headers = [
        "Content-Length: 1400000",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Server: old",
        "X-Hop: kept",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "SET-COOKIE: c",
        "Connection: close, X-Hop",
        "X-Hop: no",
        "Expires: a:b\r\n\tc",
    ]
    original = response("a", "<http://a.example>", 1, original_headers, payload)
    [row] = resolve_records(
        spark, [original, revisit("b", "http://a.example", 2, revisit_headers)]
    ).collect()
    assert row.payload == payload
    assert row.headers == [
        ("content-length", "1400000"),
        ("server", "old"),
        ("x-hop", "kept"),
        ("set-cookie", "c"),
        ("expires", "a:b c"),
    ]


def test_handles_malformed_and_edge_case_records(spark):
    url = "http://a.example/"
    records = [
        *[None, b"", b"\xff not a record"],
        *[response("good", url, 1)] * 2,
        response("undated", url, None),
        response("missing", url, 2, status=404),
        response("truncated", url, 3, fields=["WARC-Truncated: length"]),
        response("torn", url, 4, payload=b"0123456789")[:-9],
        response("nowhere", "", 1),
        record("revisit", "same digest", url, 9, 200),
        *[revisit("repeated", url, 9)] * 2,
        revisit("no block", url, 9, status=None),
        revisit("no date", url, None),
        revisit("no url", "", 9),
        revisit("", url, 1),
    ]
    assert collect_sorted_rows(
        resolve_records(spark, records).select("record_id", "original_id", "outcome")
    ) == [
        (None, None, "no_original"),
        ("no block", "good", "resolved"),
        ("no date", None, "no_original"),
        ("no url", None, "no_original"),
        *[("repeated", "good", "resolved")] * 2,
    ]
    assert resolve_records(spark, []).collect() == []

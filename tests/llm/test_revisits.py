import random

import pytest
from pyspark.sql.functions import col, lit

from tallywick.llm.revisits import resolve_revisits
from tallywick.llm.warc import canonical_url, parse_records
from tallywick.plans.side_tables import create_local_df
from tests.comparing import assert_same_rows

WARC_PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)
TAG = 'ETag: "a"'
DATE = "Last-Modified: Fri, 01 Dec 2023 00:00:00 GMT"


def record(kind, record_id, url, second, block, *fields):
    """Build a synthetic WARC record."""
    header_lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: 2024-03-10T07:00:{second:02}Z",
        *fields,
        f"content-length: {len(block)}",
    ]
    return "\r\n".join(header_lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_http_message(status, headers, payload=b""):
    return "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + payload


def make_response_record(
    record_id, url, second, headers=(TAG,), payload=b"page", status=200, fields=()
):
    return record(
        "response",
        record_id,
        url,
        second,
        make_http_message(status, headers, payload),
        *fields,
    )


def make_revisit_record(record_id, url, second, headers=(TAG,), fields=()):
    return record(
        "revisit",
        record_id,
        url,
        second,
        make_http_message(304, headers),
        WARC_PROFILE_HEADER,
        *fields,
    )


def parse_raw_records(spark, records):
    return parse_records(
        create_local_df(
            spark, [(raw_record,) for raw_record in records], "record binary"
        )
    )


def test_canonicalizes_urls(spark):
    cases = [
        ("HTTP://User:pw@WWW.Example.ORG.:80", "example.org/"),
        (" <https://example.org:443/a/./b/../C#top> ", "example.org/a/C"),
        ("http://example.org:443/../a/b/..", "example.org:443/a/"),
        ("http://example.org/%7e%2f%zz%2541/%2E%2e/x", "example.org/x"),
        ("http://example.org/%7e%2f%zz%2541", "example.org/~%2F%zz%2541"),
        ("http://example.org/p?b=2&utm_source=x&&a=%3d", "example.org/p?a=%3D&b=2"),
        ("http://[::1]:8080/p//q/?gclid=1", "[::1]:8080/p//q/"),
        ("ftp://example.org/é", "ftp://example.org/é"),
        (" ", None),
        (None, None),
    ]
    urls_df = create_local_df(spark, [case[:1] for case in cases], "url string")
    assert_same_rows(urls_df.withColumn("canonical", canonical_url(col("url"))), cases)


def test_revisit_resolution_outcomes(spark):
    digest_fields = ["WARC-Payload-Digest: sha1:AB"]
    records = [
        *(
            make_response_record(
                "r", f"http://{host}/", 1, [TAG, DATE], fields=digest_fields
            )
            for host in "abcdefg"
        ),
        make_revisit_record(
            "weak tag", "https://www.A#x", 2, ['etag: W/"a"', "Last-Modified: other"]
        ),
        make_revisit_record("date", "http://b", 2, [DATE]),
        record(
            "revisit", "digest", "http://b", 2, b"", WARC_PROFILE_HEADER, *digest_fields
        ),
        make_response_record("plain 304", "http://b", 2, status=304),
        make_revisit_record("other tag", "http://c", 2, ['ETag: "b"', DATE]),
        make_revisit_record(
            "other digest", "http://c", 2, fields=["WARC-Payload-Digest: sha1:CD"]
        ),
        make_revisit_record("nothing", "http://d", 2, []),
        make_revisit_record("same instant", "http://e", 1),
        make_response_record("newer", "http://f", 2, ['ETag: "b"']),
        make_revisit_record("outdated", "http://f", 3),
        make_response_record("cut", "http://g", 2, fields=["WARC-Truncated: time"]),
        make_response_record("short", "http://g", 2)[:-6],
        make_response_record("partial", "http://g", 2, status=206),
        *[make_revisit_record("twice", "http://g", 3)] * 2,
        make_revisit_record("no url", "", 3),
        make_revisit_record("no time", "http://a", 99),
        None,
        b"",
        b"\xff not a record",
    ]
    ids_by_outcome = {
        "resolved": ["weak tag", "date", "digest", "plain 304", "twice", "twice"],
        "validator_mismatch": ["other tag", "other digest", "outdated"],
        "no_validator": ["nothing"],
        "no_earlier_response": ["same instant", "no url", "no time"],
    }
    expected = [
        (record_id, outcome, b"page" if outcome == "resolved" else None)
        for outcome, record_ids in ids_by_outcome.items()
        for record_id in record_ids
    ]
    conflicting_columns = dict.fromkeys(
        ["outcome", "original", "canonical_url", "micros"], lit(0)
    )
    result_df = resolve_revisits(
        parse_raw_records(spark, records).withColumns(conflicting_columns)
    )
    assert_same_rows(result_df.select("record_id", "outcome", "payload"), expected)


def test_only_permitted_headers_are_refreshed(spark):
    payload = bytes(range(256)) * 4_000 + b"\r\n\r\n"
    original_headers = [
        TAG,
        "Content-Length: 9",
        "vary: a",
        "Vary: b",
        "Expires: soon,\r\n really",
    ]
    revisit_headers = [
        TAG,
        "Content-Length: 0",
        "Connection: close",
        "VARY: c",
        "Date: today",
    ]
    records = [
        *[make_response_record("r", "http://a", 1, original_headers, payload)] * 2,
        make_revisit_record("v", "http://a", 2, revisit_headers),
    ]
    (row,) = resolve_revisits(parse_raw_records(spark, records)).collect()
    expected_headers = [
        "Content-Length: 9",
        "Expires: soon, really",
        TAG,
        "VARY: c",
        "Date: today",
    ]
    assert [f"{name}: {value}" for name, value in row.headers] == expected_headers
    assert (row.original_id, row.payload) == ("r", payload)
    assert (row.captured_at - row.original_at).total_seconds() == 1


@pytest.mark.usefixtures("any_size")
def test_range_partitioned_hot_url_matches_brute_force(spark, settings):
    settings("spark.sql.shuffle.partitions", 12)
    rng = random.Random(1)

    def generate_captures(n_captures):
        urls = rng.choices(
            ["http://a", "http://hot", "http://z"], [1, 10, 1], k=n_captures
        )
        return [(f"n{n}", url, rng.randrange(20)) for n, url in enumerate(urls)]

    responses = generate_captures(14)
    revisits = generate_captures(300)
    records = [
        make_response_record(*capture, payload=capture[0].encode())
        for capture in responses
    ]
    result_df = resolve_revisits(
        parse_raw_records(
            spark, records + [make_revisit_record(*capture) for capture in revisits]
        )
    )
    expected = []
    for record_id, url, second in revisits:
        earlier_responses = [
            (resp_second, resp_id)
            for resp_id, resp_url, resp_second in responses
            if resp_url == url and resp_second < second
        ]
        _, original_id = max(earlier_responses, default=(None, None))
        expected.append((record_id, original_id, original_id and original_id.encode()))
    assert_same_rows(result_df.select("record_id", "original_id", "payload"), expected)


def test_empty_input_returns_no_rows(spark):
    assert resolve_revisits(parse_raw_records(spark, [])).count() == 0

"""Tests for WARC archives (round trip, independent reader) and the merged capture index (against a reference sort)."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tastetrail.llm import capture_index, queries, warc
from tastetrail.workspace import materialize_as_parquet
from tests.brute_force import group_by_key
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_dataframe, make_prose, write_tables

# Synthetic pages. One payload and one URL mimic WARC record headers to test for header injection.
PAGES = [
    *((n, f"http://example.org/{n % 7}", make_prose(n % 20)) for n in range(50)),
    (50, None, None),
    (51, "http://example.org/é x\r\nWARC-Type: forged", ""),
    (52, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n語\r\n\r\n"),
    (53, "http://example.org/long", make_prose(0, 300_000)),
    (None, "http://example.org/no-id", make_prose(3)),
    (49, "http://example.org/0", make_prose(9)),
    (9, "http://example.org/2", make_prose(9)),
]


def expected_records(min_bytes=0):
    page_ids_by_html = group_by_key(
        (html or "", page_id) for page_id, _, html in PAGES if page_id is not None
    )
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = max(page_ids_by_html[html or ""])
        type_and_ref = (
            ("response", None)
            if page_id == canonical_id or len(payload) < min_bytes
            else ("revisit", canonical_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref, payload


def test_each_page_is_response_or_revisit_of_duplicate_with_highest_id(
    spark, tmp_path, either_join
):
    captures_df = queries.archived_captures(spark, write_tables(tmp_path, pages=PAGES))
    assert_rows_equal(
        captures_df.select(captures_df.columns[:5]),
        [row[:5] for row in expected_records()],
    )


def test_multi_archive_write_is_idempotent_and_round_trips(spark, tmp_path):
    pages_df = make_dataframe(spark, "pages", PAGES).selectExpr(
        "*", "timestamp_seconds(86400 * page_id) AS fetched"
    )
    for _ in range(2):
        archives_df = warc.write_archives(
            pages_df, str(tmp_path), "fetched", min_revisit_bytes=1, archive_bytes=3000
        )
    assert sorted(map(str, tmp_path.iterdir())) == sorted(
        row.archive for row in archives_df.collect()
    )
    assert archives_df.count() > 4
    resolved_df = warc.resolve_revisits(
        materialize_as_parquet(warc.read_records(archives_df.union(archives_df)))
    )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert_rows_equal(resolved_df.select(columns), expected_records(min_bytes=1))

    record = resolved_df.filter("page_id = 31").first()
    member = gzip.decompress(
        Path(record.archive).read_bytes()[record.offset : record.offset + record.length]
    )
    header, block = member.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 1)
    lines = header.decode().split("\r\n")
    assert lines[:2] == ["WARC/1.1", "WARC-Type: response"] and block.endswith(
        b"\r\n\r\n" + make_prose(11).encode()
    )
    assert {"WARC-Date: 1970-02-01T00:00:00Z", f"Content-Length: {len(block)}"} < set(
        lines
    )


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    archives_df = warc.write_archives(
        make_dataframe(spark, "pages", PAGES[:1]), str(tmp_path)
    )
    (path,) = tmp_path.iterdir()
    path.write_bytes(path.read_bytes()[:-9])
    with pytest.raises(PythonException, match=f"{path.name}:0 is truncated"):
        warc.read_records(archives_df).collect()


@given(st.lists(st.lists(st.integers(0, 30)).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(capture_index.loser_tree_merge(runs)) == sorted(
        item for run in runs for item in run
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://user@WWW.Example.com:443/A/?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "http://blog.example.com:8080": "com,example,blog:8080)/",
        "About:Blank": "about:blank",
        None: "",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert (
        dict(urls_df.select("url", capture_index.url_key("url")).collect())
        == expected_keys
    )


def test_capture_history_is_globally_sorted_with_skewed_url(spark):
    captures_df = spark.range(900, numPartitions=5).selectExpr(
        "if(id % 97 = 1, NULL, concat('http://h', if(id % 3 = 0, 5, id % 50), 'é.example.org/')) AS url",
        "if(id % 89 = 1, NULL, concat('20', 10 + id * 7 % 13, '-01-01T00:00:00Z')) AS date",
        "string(id % 11) AS record_id",
        "'a' AS archive",
        "id % 150 AS offset",
        "'x' AS place",
        "'x' AS position",
    )
    index_df = capture_index.merge_index(
        captures_df.union(captures_df.limit(9)), range_captures=100
    )
    rows = capture_index.add_capture_history(index_df).orderBy("position").collect()
    sort_keys = [
        (row.url_key, row.timestamp or "", row.record_id, row.offset) for row in rows
    ]
    assert [row.position for row in rows] == list(range(909)) and sort_keys == sorted(
        sort_keys
    )
    for history in group_by_key(
        (row.url_key, (row.capture_number, row.n_captures)) for row in rows
    ).values():
        assert history == [(n + 1, len(history)) for n in range(len(history))]


def test_handles_empty_input(spark, tmp_path):
    assert queries.archived_captures(spark, write_tables(tmp_path)).collect() == []

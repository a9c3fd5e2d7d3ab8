"""Test that pages round-trip through WARC archives and that the merged capture index is globally sorted."""

import base64
import gzip
import hashlib
import io
from collections import Counter
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, timestamp_seconds

from scanledger.llm import jobs
from scanledger.llm.__main__ import main
from scanledger.llm.capture_index import build_capture_index, merge_runs
from scanledger.llm.urls import url_key
from scanledger.llm.warc import (
    iter_gzip_members,
    parse_record,
    read_archives,
    restore_pages,
    write_archives,
)
from scanledger.sources.stores import ParquetStore
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import evaluate, sort_rows, read_rows, collect_sorted_rows

RECORD_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)

# Synthetic test pages, including some with injected WARC headers.
PAGES = [
    (1, "http://a.example/", "<p>été 😀</p>"),
    (7, "http://b.example/", "<p>été 😀</p>"),
    (None, "about:invalid", "<p>été 😀</p>"),
    (2, None, None),
    (3, "", ""),
    *[
        (
            4,
            "http://a.example/x y%20\r\nWARC-Type: revisit",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        )
    ]
    * 2,
    (5, "http://a.example/\u2028é", generate_text("long", 400_000)),
]


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string"),
        "payload",
        "timestamp",
    )


def reference_records(rows, min_bytes: int = 0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in rows
            if other_id is not None and (other_html or "") == (html or "")
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= min_bytes and page_id != canonical_id
            else ("response", None)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=9))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs([iter(run) for run in runs])) == sorted(
        value for run in runs for value in run
    )


def test_merge_is_stable():
    assert list(map(type, merge_runs([[1.0], [True], [1]]))) == [float, bool, int]


@pytest.mark.parametrize("min_bytes", [0, 1])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes):
    write_archives(
        pages(spark, PAGES),
        str(tmp_path),
        min_revisit_bytes=min_bytes,
        archive_bytes=600,
    )
    index_df = build_capture_index(spark, str(tmp_path))
    assert collect_sorted_rows(index_df, *RECORD_COLUMNS) == sort_rows(
        reference_records(PAGES, min_bytes)
    )
    assert collect_sorted_rows(restore_pages(spark, str(tmp_path))) == sort_rows(
        (page_id, url, html or "") for page_id, url, html in PAGES
    )

    headers = {}
    for row in index_df.collect():
        record = gzip.decompress(
            (tmp_path / row.file).read_bytes()[row.offset : row.offset + row.length]
        )
        header, _, block = record.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        headers[row.page_id] = fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
    assert (
        headers[1]["WARC-Refers-To"]
        == headers[7]["WARC-Record-ID"]
        != headers[1]["WARC-Record-ID"]
    )


def test_skewed_url_captures_are_numbered_across_range_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    rows = [
        (i, f"http://{'m' if i % 2 else 'az'[i % 4 // 2]}.example/{i % 2 or i % 7}", "")
        for i in range(400)
    ]
    timestamp_col = timestamp_seconds(col("page_id") * 37 % 90)
    write_archives(
        pages(spark, rows), str(tmp_path), timestamp_col, archive_bytes=10_000
    )
    actual = collect_sorted_rows(
        build_capture_index(spark, str(tmp_path), 40),
        "position",
        "page_id",
        "timestamp",
        "capture_no",
    )

    expected, capture_counts = [], Counter()
    for position, (url, epoch_seconds, page_id) in enumerate(
        sorted((url, key * 37 % 90, key) for key, url, _ in rows)
    ):
        capture_counts[url] += 1
        expected.append(
            (
                position,
                page_id,
                f"{datetime.fromtimestamp(epoch_seconds, timezone.utc):%FT%TZ}",
                capture_counts[url],
            )
        )
    assert actual == expected
    partitions = [
        pq.read_table(path)["page_id"].to_pylist()
        for path in sorted(tmp_path.glob("index/part-*"))
    ]
    assert (
        sum(partitions, []) == [row[1] for row in expected]
        and max(map(len, partitions)) < 100
    )


def test_url_keys(spark):
    urls = [
        "https://me@WWW.Blog.example.org:443/A?z=1&b=2#top",
        "http://example.org",
        "nothing",
        None,
    ]
    assert evaluate(spark, url_key, urls) == [
        "org,example,blog)/A?b=2&z=1",
        "org,example)/",
        ")/",
        ")/",
    ]


def test_detects_truncated_archive_and_digest_mismatch(spark, tmp_path):
    write_archives(pages(spark, PAGES[:1]), str(tmp_path))
    (archive,) = (path.read_bytes() for path in tmp_path.glob("*.warc.gz"))
    with pytest.raises(ValueError, match="ends inside"):
        list(iter_gzip_members(io.BytesIO(archive + archive[:-3])))
    with pytest.raises(ValueError, match="digest"):
        parse_record(gzip.decompress(archive).replace(b"<p>", b"<b>"))


def test_sample_matches_reference(spark, medium):
    rows = [tuple(row.values()) for row in read_rows(medium, "pages")]
    assert collect_sorted_rows(
        jobs.archived_pages(spark, medium), *RECORD_COLUMNS
    ) == sort_rows(reference_records(rows))


def test_empty_input(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path))
    assert (
        read_archives(spark, str(tmp_path)).collect()
        == build_capture_index(spark, str(tmp_path)).collect()
        == []
    )


def test_cli_writes_archives_alongside_output_table(spark, small, tmp_path):
    main(["archived_pages", "--data", small, "--output", str(tmp_path)])
    index_df = ParquetStore(spark, str(tmp_path / "tables")).read("archived_pages")
    assert (
        index_df.count()
        == restore_pages(spark, str(tmp_path / "archived_pages")).count()
        > 0
    )

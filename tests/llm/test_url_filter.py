"""Test URL rule edge cases and exact membership in the Bloom filter cascade. All hosts are fictitious."""

import pytest
from pyspark.sql.functions import col

from scanledger.llm import jobs
from scanledger.llm.bloom_cascade import MAX_BYTES_PER_KEY, build_cascade, key_hash
from scanledger.llm.url_filter import filter_urls
from tests.llm.support import assert_extra_columns_preserved, with_conflicting_columns
from tests.support import sort_rows, read_rows, collect_sorted_rows

LONG_HOST = "a." * 20_000 + "bad.example"
BLOCKLIST_ENTRIES = [
    "bad.example",
    " BAD.example ",
    "example.org",
    "https://ok.example/Page/",
    "unseen.example",
    "",
    None,
]
URL_CASES = [
    (
        "https://WWW.Example.ORG/es/x?q#f",
        "www.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("http://example.org/en/27", "example.org", "/en/27", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "block"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://com/de/", "com", "/de/", "com/de/", "block"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    (
        "x://É.example/a://example.com/de/\n",
        "É.example",
        "/a://example.com/de/\n",
        None,
        "allow",
    ),
    *[("http://m.bad.example/", "m.bad.example", "/", None, "block")] * 2,
    ("http://me@bad.example.:81/", "me@bad.example.:81", "/", None, "block"),
    ("http://notbad.example/", "notbad.example", "/", None, "allow"),
    ("http://ok.example/Page#top", "ok.example", "/Page", None, "block"),
    ("http://ok.example/page", "ok.example", "/page", None, "allow"),
    (f"http://{LONG_HOST}", LONG_HOST, "", None, "block"),
    ("bad.example/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def column(spark, name: str, values):
    return with_conflicting_columns(
        spark.createDataFrame(list(zip(values)), f"{name} string"),
        "host",
        "rule",
        "is_listed",
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 30])
def test_rules_take_precedence_over_blocklist(spark, max_broadcast_bytes):
    pages_df = column(spark, "url", [row[0] for row in URL_CASES])
    blocklist_df = column(spark, "entry", BLOCKLIST_ENTRIES)
    rows = filter_urls(
        pages_df, blocklist_df, jobs.URL_RULES, max_broadcast_bytes
    ).collect()
    assert sort_rows(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    ) == sort_rows(URL_CASES)
    assert_extra_columns_preserved(rows)


def test_cascade_eliminates_bloom_filter_false_positives(spark):
    keys_df = spark.range(20_000).select(
        "id", key_hash(col("id").cast("string")).alias("key")
    )
    cascade = build_cascade(
        keys_df.filter("id % 10 = 0"), keys_df.union(keys_df), min_probes=4
    )
    table = keys_df.toArrow()
    assert len(cascade.levels) > 2
    assert (
        cascade.contains(table["key"].combine_chunks())
        == (table["id"].to_numpy() % 10 == 0)
    ).all()
    assert sum(words.nbytes for _, words in cascade.levels) < 2000 * MAX_BYTES_PER_KEY


def test_sample_blocklist_lookup_requires_no_join(spark, medium, capsys):
    hosts = {
        row["page_id"]: row["url"].split("/")[2] for row in read_rows(medium, "pages")
    }
    blocklist = sorted(set(hosts.values()))[::7]
    result_df = jobs.url_verdicts(spark, medium, column(spark, "entry", blocklist))
    expected = {
        page_id: any(f".{host}".endswith(f".{entry}") for entry in blocklist)
        for page_id, host in hosts.items()
    }
    assert dict(collect_sorted_rows(result_df, "page_id", "is_listed")) == expected
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_empty_tables_tied_rules_and_unknown_verdicts(spark):
    pages_df = column(spark, "url", ["x://a.b/cd"])
    empty_blocklist_df = column(spark, "entry", [])
    assert (
        filter_urls(
            column(spark, "url", []), column(spark, "entry", BLOCKLIST_ENTRIES)
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        filter_urls(pages_df, empty_blocklist_df), "rule", "verdict"
    ) == [(None, "allow")]
    assert collect_sorted_rows(
        filter_urls(pages_df, empty_blocklist_df, {"b/cd": "block", "a.b/": "allow"}),
        "verdict",
    ) == [("block",)]
    with pytest.raises(ValueError, match="maybe"):
        filter_urls(pages_df, empty_blocklist_df, {"b/": "maybe"})

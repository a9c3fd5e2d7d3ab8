"""Allow or block pages by URL, using a few explicit rules first and then a blocklist of any size.

The blocklist is compiled into a Bloom filter cascade over all lookup keys of the pages' URLs. Lookups
are therefore exact for these pages and run map-side, without a join.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    lit,
    pmod,
    regexp_extract_all,
    right,
    rtrim,
    transform,
    trim,
    when,
)

from scanledger.llm import urls
from scanledger.llm.bloom_cascade import (
    MAX_BYTES_PER_KEY,
    contains_any,
    build_cascade,
    key_hash,
)
from scanledger.llm.frames import store
from scanledger.llm.tasks import CachedBroadcast

ALLOW, BLOCK = "allow", "block"

MAX_BROADCAST_BYTES = 64 << 20

# DNS name length limit. A longer host can only be blocklisted through a parent domain or a page entry.
_MAX_DOMAIN_LENGTH = 253


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Mapping[str, str] | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``is_listed`` and ``verdict`` to rows with a ``url``.

    ``rules`` maps a host and path prefix, like ``example.org/es/``, to `ALLOW` or `BLOCK`. A rule matches
    its host and all subdomains if the URL's path starts with the prefix. The longest matching rule wins,
    with ties broken by insertion order. If no rule matches, a page is blocked if it is blocklisted.

    Each ``entry`` of ``blocklist`` is a domain, which also covers its subdomains, or a domain with the
    full path of one page. Null, empty and duplicate entries are ignored. A blocklist too large for
    ``max_broadcast_bytes`` is applied in multiple passes, with the same result.

    A null or malformed URL has an empty host and path and is allowed. Duplicate rows are preserved,
    and empty input produces empty output.
    """
    rules = dict(rules or {})
    if invalid_verdicts := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {invalid_verdicts}")
    url = col("url")
    flagged = _flag_blocklisted(pages, blocklist, max_broadcast_bytes)
    with_rule = flagged.withColumns(
        {"host": urls.host(url), "path": urls.path(url)}
    ).withColumn("rule", _longest_matching_rule(rules))
    block_rules = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    is_blocked = when(isnull("rule"), col("is_listed")).otherwise(
        col("rule").isin(block_rules)
    )
    return with_rule.withColumn("verdict", when(is_blocked, BLOCK).otherwise(ALLOW))


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    def match_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        host_matches = concat(lit("."), "host").endswith(
            f".{host.encode().lower().decode()}"
        )
        return when(host_matches & col("path").startswith(slash + path), rule)

    return coalesce(
        *map(match_rule, sorted(rules, key=len, reverse=True)), lit(None).cast("string")
    )


def _page_key(url: Column) -> Column:
    return concat(urls.domain(url), rtrim(urls.path(url), lit("/")))


def _blocklist_lookup_keys(url: Column) -> Column:
    """Return the hashes of all entries that would match a URL: the page, its domain and its parent domains."""
    dotted_domain = right(
        concat(lit("."), urls.domain(url)), lit(_MAX_DOMAIN_LENGTH + 1)
    )
    domains = regexp_extract_all(dotted_domain, lit(r"(?s)\.(?=(.+))"))
    return transform(array_append(domains, _page_key(url)), key_hash)


def _flag_blocklisted(
    pages: DataFrame, blocklist: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    entry = trim("entry")
    key = _page_key(
        when(entry.contains("://"), entry).otherwise(concat(lit("://"), entry))
    )
    blocklist_keys = blocklist.filter(key != "").select(key_hash(key).alias("key"))
    lookup_keys = pages.select(explode(_blocklist_lookup_keys(col("url"))).alias("key"))
    num_buckets = blocklist_keys.count() * MAX_BYTES_PER_KEY // max_broadcast_bytes + 1
    flagged = pages.withColumn("is_listed", lit(False))
    for bucket in range(num_buckets):
        cascade = CachedBroadcast(
            pages.sparkSession,
            build_cascade(
                blocklist_keys.filter(pmod("key.low", num_buckets) == bucket),
                lookup_keys,
            ),
        )
        flagged = flagged.withColumn(
            "is_listed",
            contains_any(cascade, _blocklist_lookup_keys(col("url")))
            | col("is_listed"),
        )
        if bucket + 1 < num_buckets:
            flagged = store(flagged)
            cascade.release()
    return flagged

"""Detect benchmark contamination in training documents, and remove the matching spans or whole documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, so matching ignores
ASCII case and punctuation. A window is an n-gram of ``window_words`` words from an item, or the whole item
if it is shorter. Window hashes are broadcast, every window of every document is looked up, and each
hash match is verified word by word. Documents are never shuffled.

Null texts are treated as empty in both documents and items. An item with a null id is matched but not
listed; duplicate ids are listed once. Document rows are processed independently, so duplicate rows are
preserved. With an empty benchmark, no document is contaminated.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, pmod, struct, xxhash64

from scanledger.llm.frames import store, with_struct_fields
from scanledger.llm.tasks import Columns, CachedBroadcast, apply_text_udf, to_utf8
from scanledger.llm.words import (
    ALPHANUMERIC,
    SPANS_TYPE,
    HashSet,
    TokenizedTexts,
    remove_spans,
)

WINDOW_WORDS = 10

# Maximum size of the benchmark text per broadcast. Its index is about six times as large.
MAX_BROADCAST_BYTES = 16 << 20

_ITEM_BYTES = 64
_SCAN_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {SPANS_TYPE}"


class BenchmarkIndex:
    """N-gram index of benchmark items, with a hash set per window width and the source text for each hash."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], window_words: int
    ):
        words = TokenizedTexts(
            [b" ".join(text.translate(ALPHANUMERIC).split()) for text in texts],
            ALPHANUMERIC,
        )
        widths = np.minimum(words.counts, window_words)
        self._item_ids = item_ids
        self._text = words.raw
        self._by_width = {}
        for width in np.unique(widths[widths > 0]).tolist():
            starts, hashes = words.windows(width)
            is_window = widths[words.owner[starts]] == width
            starts = starts[is_window]
            locations = np.column_stack(
                [
                    words.owner[starts],
                    words.starts[starts],
                    words.ends[starts + width - 1],
                ]
            )
            self._by_width[width] = HashSet(hashes[is_window]), locations.astype(
                np.int32
            )

    def scan(self, words: TokenizedTexts) -> tuple[np.ndarray, list[set[str]]]:
        """Return a mask of the words covered by a matching window, and the item ids matched in each text."""
        hit_starts = []
        hit_ends = []
        ids_by_window = {}
        windows_by_text = [set() for _ in words.counts]
        for width, (hash_set, locations) in self._by_width.items():
            starts, hashes = words.windows(width)
            for window_idx, entries in hash_set.find(hashes):
                start = starts[window_idx]
                window = b" ".join(words.spelled(start, start + width))
                if window not in ids_by_window:
                    candidates = locations[entries].tolist()
                    ids_by_window[window] = {
                        self._item_ids[item]
                        for item, lo, hi in candidates
                        if self._text[lo:hi] == window
                    }
                if ids_by_window[window]:
                    hit_starts.append(start)
                    hit_ends.append(start + width)
                    windows_by_text[words.owner[start]].add(window)
        return words.covered(hit_starts, hit_ends), [
            set().union(*map(ids_by_window.get, windows)) - {None}
            for windows in windows_by_text
        ]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words in a matching window), the sorted matching ``item_ids`` and the hit ``spans``.

    ``benchmark`` has ``item_id`` and ``text`` columns. If it exceeds ``max_broadcast_bytes``, it is
    hash-partitioned into shards of about that size and the documents are scanned once per shard.
    Sharding does not change the result.
    """
    items = benchmark.select(
        col("item_id").cast("string"), to_utf8().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(length("text") + _ITEM_BYTES)).first()[0] or 1
    num_shards = -(-total_bytes // max_broadcast_bytes)
    scanned = documents
    for shard_id in range(num_shards):
        shard = (
            items.filter(pmod(xxhash64("item_id", "text"), num_shards) == shard_id)
            .toArrow()
            .to_pydict()
        )
        index = CachedBroadcast(
            documents.sparkSession,
            BenchmarkIndex(shard["item_id"], shard["text"], window_words),
        )
        prior_match_cols = (col("item_ids"), col("spans")) if shard_id else ()
        scanned = with_struct_fields(
            scanned,
            apply_text_udf(
                partial(_scan_texts, index), _SCAN_SCHEMA, *prior_match_cols
            ),
        )
        if shard_id + 1 < num_shards:
            scanned = store(scanned)
            index.release()
    return scanned


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain a benchmark window and return the rest unchanged."""
    scanned = find_contamination(
        documents.select(struct("*").alias("row"), "text"), benchmark, window_words
    )
    return scanned.filter("n_hit = 0").select("row.*")


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matching spans from ``text``. Drop any document in which the removal creates a new match."""
    scanned = find_contamination(
        documents.select(struct("*").alias("row"), "text"), benchmark, window_words
    )
    scanned = scanned.withColumn(
        "cut", apply_text_udf(_remove_spans_batch, "text string", col("spans"))["text"]
    )
    cleaned = scanned.select(
        col("row").withField("text", coalesce("cut", "text")).alias("row")
    )
    return drop_contaminated(cleaned.select("row.*"), benchmark, window_words)


def _scan_texts(
    index: CachedBroadcast[BenchmarkIndex],
    texts: list[bytes],
    item_ids: Sequence = (),
    spans: Sequence = (),
) -> Columns:
    words = TokenizedTexts(texts, ALPHANUMERIC)
    is_hit, matched_ids = index.value.scan(words)
    if spans:
        is_hit |= words.marked_by(spans)
        matched_ids = [
            ids.union(prior_ids) for ids, prior_ids in zip(matched_ids, item_ids)
        ]
    return {
        "n_words": words.counts,
        "n_hit": words.count(is_hit),
        "item_ids": [sorted(ids) for ids in matched_ids],
        "spans": words.spans(is_hit),
    }


def _remove_spans_batch(texts: list[bytes], spans: list[list[dict]]) -> Columns:
    return {
        "text": [
            remove_spans(text.decode(), text_spans) if text_spans else None
            for text, text_spans in zip(texts, spans)
        ]
    }

"""Find exact duplicate passages across documents, regardless of paragraph boundaries.

Paragraph-level deduplication misses a passage that is quoted inside a paragraph or spans several short
ones. Each sliding window of ``min_words`` words is therefore also treated as a paragraph with a single
LSH band: its minimum shingle hash, called the anchor. Identical windows have identical anchors, so there
are no false negatives. Adjacent windows usually share an anchor and are merged into one run (winnowing;
Schleimer, Wilkerson and Aiken, 2003). Identical runs are matched directly. Individual windows are
compared, using 128 hash bits, only when the same anchor occurs in runs with different content.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, struct

from scanledger.llm.frames import DOCUMENT_KEY, Store, prefilter_by_doc_ids
from scanledger.llm.minhash import sliding_minima
from scanledger.llm.tasks import Columns, map_texts
from scanledger.llm.words import LOWER_CASE, TokenizedTexts, concat_ranges
from scanledger.operators.joins import skew_aware_join

_PASSAGE_SCHEMA = (
    "doc_id long, version int, first_word long, n_words long, anchor long, digest long"
)
_CONTENT_KEY = ["anchor", "digest"]
_POSITION_MASK = np.uint64((1 << 32) - 1)


def find_duplicate_passages(
    texts: DataFrame, min_words: int, materialize: Store
) -> DataFrame:
    """Return spans that together cover exactly the windows also found in a document with a smaller id.

    Each row has the document key, ``first_word``, ``n_words`` and ``source_id``, the id of one such document.
    """
    runs = materialize(
        map_texts(texts, partial(_extract_runs, min_words), _PASSAGE_SCHEMA)
    )
    has_multiple_digests = (F.min("digest") != F.max("digest")).alias("is_varied")
    candidate_runs = materialize(
        skew_aware_join(
            runs,
            _filter_cross_document(runs, ["anchor"], has_multiple_digests).drop(
                "source_id"
            ),
            "anchor",
        )
    )
    runs_with_source = materialize(
        skew_aware_join(
            candidate_runs,
            _filter_cross_document(candidate_runs, _CONTENT_KEY),
            _CONTENT_KEY,
            "left",
        )
    )
    is_duplicate = coalesce(col("doc_id") > col("source_id"), lit(False))

    unresolved_runs = runs_with_source.filter(col("is_varied") & ~is_duplicate).groupBy(
        *DOCUMENT_KEY
    )
    unresolved_runs = materialize(
        unresolved_runs.agg(
            collect_set(struct("first_word", "n_words", "anchor")).alias("runs")
        )
    )
    candidate_texts = prefilter_by_doc_ids(
        texts, unresolved_runs.select("doc_id")
    ).join(unresolved_runs, list(DOCUMENT_KEY))
    windows = materialize(
        map_texts(
            candidate_texts, partial(_extract_windows, min_words), _PASSAGE_SCHEMA
        )
    )
    matched_windows = skew_aware_join(
        windows, _filter_cross_document(windows, _CONTENT_KEY), _CONTENT_KEY
    )
    columns = [*DOCUMENT_KEY, "first_word", "n_words", "source_id"]
    return (
        runs_with_source.select(columns)
        .union(matched_windows.select(columns))
        .filter(is_duplicate)
    )


def _filter_cross_document(
    spans: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    id_ranges = spans.groupBy(*keys).agg(
        F.min("doc_id").alias("source_id"),
        F.max("doc_id").alias("last_id"),
        *extra_aggs
    )
    return id_ranges.filter("source_id < last_id").drop("last_id")


def _extract_runs(min_words: int, texts: list[bytes], rows: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(texts, LOWER_CASE)
    shingle_words = -(-min_words // 3)
    shingles = words.sliding_hashes(shingle_words)
    starts = words.window_starts(min_words)
    # Pack the position into the low 32 bits so the minimum identifies the leftmost shingle with the smallest hash.
    packed_hashes = shingles & ~_POSITION_MASK | np.arange(
        len(shingles), dtype=np.uint64
    )
    anchor_positions = (
        sliding_minima(packed_hashes, min_words + 1 - shingle_words)[starts]
        & _POSITION_MASK
    ).view(np.int64)
    run_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    lengths = np.diff(run_starts, append=len(anchor_positions)) + min_words - 1
    return _build_passage_columns(
        words,
        rows,
        starts[run_starts],
        lengths,
        shingles[anchor_positions[run_starts]].view(np.int64),
    )


def _extract_windows(
    min_words: int, texts: list[bytes], rows: pa.RecordBatch
) -> Columns:
    words = TokenizedTexts(texts, LOWER_CASE)
    first_word, n_words, anchors = (
        field.to_numpy() for field in rows["runs"].flatten().flatten()
    )
    window_counts = n_words + 1 - min_words
    starts = concat_ranges(
        words.bounds[rows["runs"].value_parent_indices().to_numpy()] + first_word,
        window_counts,
    )
    return _build_passage_columns(
        words,
        rows,
        starts,
        np.full(len(starts), min_words),
        anchors.repeat(window_counts),
    )


def _build_passage_columns(
    words: TokenizedTexts,
    rows: pa.RecordBatch,
    starts: np.ndarray,
    lengths: np.ndarray,
    anchors: np.ndarray,
) -> Columns:
    row_indices = words.owner[starts]
    return {
        **{name: rows[name].take(row_indices) for name in DOCUMENT_KEY},
        "first_word": starts - words.bounds[row_indices],
        "n_words": lengths,
        "anchor": anchors,
        "digest": words.range_hashes(starts, starts + lengths).view(np.int64),
    }

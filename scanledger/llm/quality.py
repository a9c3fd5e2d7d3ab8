"""Filter low-quality text with two heuristic rules, then an isolation forest over text statistics.

Words are split on ASCII whitespace. Null and empty texts have no words and fail the minimum length
rule. Each row is scored on its full text alone: duplicate rows get identical predictions, and a null
``doc_id`` only means that no label applies. Empty input produces empty output.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct, when, xxhash64

from scanledger.llm.frames import (
    lowest,
    hash_to_fraction,
    scratch_tables,
    store,
    with_struct_fields,
)
from scanledger.llm.isolation_forest import IsolationForest
from scanledger.llm.tasks import Columns, CachedBroadcast, apply_text_udf
from scanledger.llm.words import AS_WRITTEN, WHITE_SPACE, TokenizedTexts, mix64
from scanledger.operators.joins import skew_aware_join

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_dup_line_words",
    "n_non_words",
    "n_capitals",
    "n_marks",
    "n_stutters",
)

# Model features: each statistic is normalized by the word count or the character count.
_RATIO_DENOMINATORS = {
    "n_words": "word_chars",
    "n_capitals": "word_chars",
    "n_marks": "word_chars",
    "n_symbols": "n_words",
    "n_non_words": "n_words",
    "n_stutters": "n_words",
    "n_repeat_words": "n_words",
    "n_dup_line_words": "n_words",
}

# Round scores so calibration aggregates at most 10,001 groups, regardless of the number of labels.
_SCORE_DIGITS = 4
_PREDICTION_SCHEMA = "anomaly_score double, kept boolean"

_BYTE_CLASSES = {
    b"s": b"#*$%&|<>",
    b"c": bytes(range(ord("A"), ord("Z") + 1)),
    b"m": b"!\"'()+,-./:;=?@[\\]^_`{}~",
    # Whitespace and UTF-8 continuation bytes do not count toward word length.
    b" ": WHITE_SPACE + bytes(range(0x80, 0xC0)),
}
_BYTE_TO_CLASS = bytes(
    next((ord(name) for name, members in _BYTE_CLASSES.items() if byte in members), 0)
    for byte in range(256)
)
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the maximum anomaly score allowed for a retained document."""

    forest: CachedBroadcast[IsolationForest]
    threshold: float

    def judge(self, statistics: Columns) -> Columns:
        """Predict ``anomaly_score`` and ``kept`` for a batch of statistics from `add_quality_statistics`."""
        scores = self.forest.value.scores(_features(statistics)).round(_SCORE_DIGITS)
        return {
            "anomaly_score": scores,
            "kept": ~np.asarray(statistics["base_failed"]) & (scores <= self.threshold),
        }

    def add_verdicts(self, statistics: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``kept`` columns to a DataFrame of precomputed statistics."""

        def predict_batch(rows: pa.Array) -> pa.Array:
            return pa.record_batch(
                self.judge(pa.RecordBatch.from_struct_array(rows))
            ).to_struct_array()

        return with_struct_fields(
            statistics,
            arrow_udf(predict_batch, _PREDICTION_SCHEMA)(
                struct(*STATISTICS, "base_failed")
            ),
        )


def add_quality_statistics(documents: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns and ``base_failed`` (under 20 words, or over 30% in repeated 8-grams).

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_marks`` other
    ASCII punctuation and ``n_capitals`` A-Z. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_dup_line_words`` their words. ``n_repeat_words`` counts words in 8-grams that occur
    more than once in the text, ``n_non_words`` words that start with punctuation, and ``n_stutters`` words
    identical to the next word.
    """
    schema_ddl = ", ".join(
        [*(f"{name} long" for name in STATISTICS), "base_failed boolean"]
    )
    return with_struct_fields(
        documents, apply_text_udf(_compute_statistics, schema_ddl)
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_trees: int = 200,
    samples_per_tree: int = 256,
    max_depth: int = 3,
) -> QualityModel:
    """Fit an isolation forest on documents that pass the heuristic rules, and calibrate its threshold.

    Training is unsupervised and uses a uniform sample of at most ``n_trees * samples_per_tree`` rows.
    The threshold minimizes misclassifications over all labelled documents. ``labels`` has ``doc_id`` and
    ``quality`` (1 for good, 0 for low quality); null labels are ignored and the maximum per document is used.
    Ties go to the highest threshold, so the forest rejects nothing if there are no negative labels.
    """
    passing = statistics.filter(~col("base_failed"))
    candidates = passing.select(
        hash_to_fraction(xxhash64("doc_id", *STATISTICS)).alias("lot"), *STATISTICS
    )
    sample = (
        lowest(candidates, "lot", n_trees * samples_per_tree)
        .distinct()
        .toArrow()
        .sort_by("lot")
    )
    forest = CachedBroadcast(
        statistics.sparkSession,
        IsolationForest(_features(sample), n_trees, samples_per_tree, max_depth),
    )

    gain = when(F.max("quality") > 0, 1).otherwise(-1).alias("gain")
    labelled = skew_aware_join(
        passing,
        labels.filter("quality IS NOT NULL").groupBy("doc_id").agg(gain),
        "doc_id",
    )
    gains = (
        QualityModel(forest, threshold=1.0)
        .add_verdicts(labelled)
        .groupBy("anomaly_score")
        .sum("gain")
    )
    return QualityModel(forest, best_threshold(dict(gains.collect())))


def best_threshold(gains: dict[float, int]) -> float:
    """Return the midpoint between scores that maximizes cumulative gain, or 1.0 if accepting all is best.

    ``gains`` maps each anomaly score to its number of positive labels minus negative labels.
    """
    scores = sorted(gains)
    cumulative_gains = np.cumsum([0, *(gains[score] for score in scores)])
    n_accepted = len(scores) - int(cumulative_gains[::-1].argmax())
    return (
        1.0
        if n_accepted == len(scores)
        else ([0.0, *scores][n_accepted] + scores[n_accepted]) / 2
    )


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, the `add_quality_statistics` columns, ``anomaly_score`` and ``kept`` for each row.

    The texts are scanned only once.
    """
    statistics = store(
        add_quality_statistics(documents.select("doc_id", "text")).drop("text")
    )
    return fit_quality_model(statistics, labels).add_verdicts(statistics)


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows that pass `score_quality`, unchanged. Statistics are recomputed to avoid shuffling the texts."""
    with scratch_tables(documents.sparkSession) as materialize:
        model = fit_quality_model(
            materialize(
                add_quality_statistics(documents.select("doc_id", "text")).drop("text")
            ),
            labels,
        )
    return documents.filter(
        apply_text_udf(
            lambda texts: model.judge(_compute_statistics(texts)), _PREDICTION_SCHEMA
        )["kept"]
    )


def _features(statistics: Columns) -> np.ndarray:
    """Build the feature matrix. Ratios are squared because small values are normal and only large ones signal low quality."""
    ratios = [
        np.asarray(statistics[numerator]) / np.maximum(statistics[denominator], 1)
        for numerator, denominator in _RATIO_DENOMINATORS.items()
    ]
    return np.minimum(np.column_stack(ratios), 1) ** 2


def _compute_statistics(texts: list[bytes]) -> Columns:
    words = TokenizedTexts(texts, AS_WRITTEN)
    starts, hashes = words.windows(REPEAT_WINDOW)
    hashes += mix64(np.arange(len(texts), dtype=np.uint64))[words.owner[starts]]
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    n_repeat_words = words.count(
        words.covered(repeat_starts, repeat_starts + REPEAT_WINDOW)
    )
    bigram_starts = words.window_starts(2)

    byte_classes = [text.translate(_BYTE_TO_CLASS) for text in texts]
    line_counts = [
        Counter(line for line in text.split(b"\n") if line.strip()) for text in texts
    ]
    return {
        "n_words": words.counts,
        "word_chars": [len(text) - text.count(b" ") for text in byte_classes],
        "n_symbols": [text.count(b"s") for text in byte_classes],
        "n_dup_lines": [counts.total() - len(counts) for counts in line_counts],
        "n_repeat_words": n_repeat_words,
        "n_dup_line_words": [
            sum((n - 1) * len(line.split()) for line, n in counts.items() if n > 1)
            for counts in line_counts
        ],
        "n_non_words": words.count(
            ~_IS_WORD_BYTE[np.frombuffer(words.raw, np.uint8)[words.starts]]
        ),
        "n_capitals": [text.count(b"c") for text in byte_classes],
        "n_marks": [text.count(b"m") for text in byte_classes],
        "n_stutters": words.count(
            bigram_starts[
                words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]
            ]
        ),
        "base_failed": (words.counts < MIN_WORDS)
        | (100 * n_repeat_words > MAX_REPEAT_PERCENT * words.counts),
    }

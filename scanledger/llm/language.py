"""Language identification using a string kernel and kernel ridge regression.

Text similarity is based on shared character n-grams of length one to four, using the blended-spectrum
presence kernel (Ionescu, Popescu and Cahill, 2014), normalized so that self-similarity is 1. The
Nystroem approximation restricts the model to a few landmark texts, which reduces training to a
distributed sum and one small linear system that fits all languages one-vs-rest.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from scanledger.llm.frames import (
    lowest,
    hash_to_fraction,
    scratch_tables,
    with_struct_fields,
)
from scanledger.llm.tasks import (
    Columns,
    CachedBroadcast,
    chunk_slices,
    apply_text_udf,
    to_utf8,
)
from scanledger.operators.joins import skew_aware_join
from scanledger.operators.ranking import get_top_n_rows

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

# N-grams are hashed to this many bits, which bounds the size of the lookup tables regardless of the input.
_NGRAM_HASH_BITS = 20
_TEXTS_PER_MATMUL = 32
_MIN_LANDMARKS = 4


def hash_ngrams(text: str) -> np.ndarray:
    """Return the sorted, distinct n-gram hashes of the full lowercased text."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    hashes = []
    rolling_hash = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        rolling_hash = (rolling_hash[:-1] + code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        rolling_hash ^= rolling_hash >> np.uint32(15)
        hashes.append(rolling_hash)
    sorted_hashes = np.sort(np.concatenate(hashes) >> np.uint32(32 - _NGRAM_HASH_BITS))
    return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]


class Landmarks:
    """N-gram sets of the landmark texts, stored as a bit matrix of n-grams by landmarks."""

    def __init__(self, ngram_sets: Sequence[np.ndarray]):
        self._grams = np.unique(np.concatenate(ngram_sets))
        self._scale = np.array(
            [len(ngrams) ** -0.5 for ngrams in ngram_sets], np.float32
        )
        # Row 0 is reserved for n-grams that do not occur in any landmark.
        self._bits = np.zeros(
            (len(self._grams) + 1, -(-len(ngram_sets) // 8)), np.uint8
        )
        for i, ngrams in enumerate(ngram_sets):
            self._bits[np.searchsorted(self._grams, ngrams) + 1, i // 8] |= (
                0x80 >> i % 8
            )

    def kernel(self, ngram_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return np.vstack(
            [
                presence @ self._features(rows)
                for presence, rows in self.presence(ngram_sets)
            ]
        )

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute each n-gram's contribution to ``kernel @ coefficients``, so scoring needs no kernel matrix."""
        blocks = np.array_split(
            np.arange(len(self._bits)), len(self._bits) // 10_000 + 1
        )
        return np.vstack(
            [self._features(rows) @ coefficients for rows in blocks]
        ).astype(np.float32)

    def presence(
        self, ngram_sets: Sequence[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the normalized presence matrix of each batch of texts and the n-gram row index of each column."""
        for start in range(0, len(ngram_sets), _TEXTS_PER_MATMUL):
            rows = [
                self._row_of.take(ngrams)
                for ngrams in ngram_sets[start : start + _TEXTS_PER_MATMUL]
            ]
            is_used = np.zeros(len(self._bits), bool)
            is_used[np.concatenate(rows)] = True
            row_to_column = np.cumsum(is_used) - 1
            matrix = np.zeros((len(rows), row_to_column[-1] + 1), np.float32)
            for vector, ngram_rows in zip(matrix, rows):
                vector[row_to_column.take(ngram_rows)] = len(ngram_rows) ** -0.5
            yield matrix, np.flatnonzero(is_used)

    def _features(self, rows: np.ndarray) -> np.ndarray:
        return (
            np.unpackbits(self._bits[rows], axis=1, count=len(self._scale))
            * self._scale
        )

    @cached_property
    def _row_of(self) -> np.ndarray:
        hash_to_row = np.zeros(1 << _NGRAM_HASH_BITS, np.int32)
        hash_to_row[self._grams] = np.arange(1, len(self._grams) + 1)
        return hash_to_row


class LanguageModel:
    """One regression per language on the landmark kernel values. A model with no languages predicts ``und``."""

    def __init__(
        self,
        languages: Sequence[str] = (),
        landmarks: Landmarks | None = None,
        coefficients: np.ndarray | None = None,
    ):
        self.languages = list(languages)
        self._landmarks = landmarks
        self._weights = landmarks.gram_weights(coefficients) if landmarks else None

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-scoring language of each text and its regression score, clipped to [0, 1]."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = [
            i for i, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if valid_indices and self.languages:
            batches = self._landmarks.presence(
                [hash_ngrams(texts[i]) for i in valid_indices]
            )
            raw_scores = np.vstack(
                [presence @ self._weights[rows] for presence, rows in batches]
            )
            labels[valid_indices] = np.array(self.languages, object)[
                raw_scores.argmax(axis=1)
            ]
            scores[valid_indices] = raw_scores.max(axis=1).clip(0, 1)
        return labels, scores.round(4)


def fit_language_model(
    labelled: DataFrame,
    max_training_rows: int = 20_000,
    landmark_count: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Train on distinct ``text`` and ``lang`` pairs, ignoring rows with a null label or no letters.

    At most ``max_training_rows`` full texts are sampled, weighted to balance rare and common languages.
    The first sampled texts of each language, in hash order, become landmarks. Each language gets an
    equal share of ``landmark_count``, with a minimum of four.
    """
    valid = labelled.select("text", "lang").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    valid = valid.withColumn("lot", xxhash64("text", "lang"))
    with scratch_tables(labelled.sparkSession) as materialize:
        row_keys = materialize(valid.select("lot", "lang").distinct())
        priority = hash_to_fraction(col("lot")) * col("count")
        ranked = skew_aware_join(
            row_keys, row_keys.groupBy("lang").count(), "lang"
        ).withColumn("priority", priority)
        sampled_keys = lowest(ranked, "priority", max_training_rows).select("lot")
        sample = materialize(
            valid.join(broadcast(sampled_keys), "lot", "left_semi").distinct()
        )

        per_language = max(
            landmark_count // (sample.select("lang").distinct().count() or 1),
            _MIN_LANDMARKS,
        )
        landmark_keys = get_top_n_rows(
            sample.drop("text"), ["lot"], per_language, by=["lang"]
        ).select("lot")
        ngrams = apply_text_udf(
            lambda texts: {"grams": [hash_ngrams(text.decode()) for text in texts]},
            "grams array<int>",
        )
        landmark_table = (
            sample.join(broadcast(landmark_keys), "lot")
            .select("lang", "lot", ngrams["grams"].alias("grams"))
            .toArrow()
        )
        if not landmark_table.num_rows:
            return LanguageModel()
        ngram_sets = [
            hashes.values.to_numpy()
            for hashes in landmark_table.sort_by("lot")["grams"]
        ]
        languages = sorted(set(landmark_table["lang"].to_pylist()))
        landmarks = Landmarks(ngram_sets)
        sums = _normal_equations(
            sample, languages, CachedBroadcast(labelled.sparkSession, landmarks)
        )

    gram_matrix, targets = np.hsplit(sums, [len(ngram_sets)])
    penalty = ridge * (landmarks.kernel(ngram_sets) + 1e-4 * np.eye(len(ngram_sets)))
    return LanguageModel(
        languages, landmarks, np.linalg.solve(gram_matrix + penalty, targets)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` by scoring each full text independently, without a shuffle.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty.
    Ties are broken by language name. Duplicate rows are preserved, and empty input gives empty output.
    """
    broadcast_model = CachedBroadcast(documents.sparkSession, model)

    def predict(texts: list[bytes]) -> Columns:
        return dict(
            zip(
                ("lang_pred", "score"),
                broadcast_model.value.predict([text.decode() for text in texts]),
            )
        )

    return with_struct_fields(
        documents, apply_text_udf(predict, "lang_pred string, score double")
    )


def _normal_equations(
    sample: DataFrame, languages: list[str], landmarks: CachedBroadcast[Landmarks]
) -> np.ndarray:
    """Compute ``[K'K | K'Y]``, where K is the sample-by-landmark kernel matrix and Y holds the one-hot labels."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                kernel = landmarks.value.kernel(
                    [
                        hash_ngrams(text.decode())
                        for text in batch["text"][chunk].to_pylist()
                    ]
                )
                targets = np.equal.outer(
                    np.array(batch["lang"][chunk]), np.array(languages, object)
                )
                partial_sum = kernel.T.astype(np.float64) @ np.hstack([kernel, targets])
                total = partial_sum if total is None else total + partial_sum
        if total is not None:
            row, column = np.indices(total.shape).reshape(2, -1)
            yield pa.record_batch(
                {"row": row, "column": column, "value": total.ravel()}
            )

    entries = sample.select(to_utf8().alias("text"), "lang").mapInArrow(
        sum_partition, "row long, column long, value double"
    )
    row, column, value = (
        array.to_numpy()
        for array in entries.groupBy("row", "column").sum("value").toArrow().columns
    )
    sums = np.zeros((row.max() + 1, column.max() + 1))
    sums[row, column] = value
    return sums

"""Detect license text anywhere in a document, even if it is reflowed or lightly edited.

MinHash band keys are computed for overlapping windows of each text. A template becomes a candidate when
one of its windows shares a key, and matches if the surrounding text contains enough of the template's
shingles, compared word for word. Words are runs of letters and digits, with A-Z lowercased.

Window size and banding are chosen per template so that matches are not lost at window boundaries. If a
match has the required fraction of shingles in place, it fully contains a window with similarity of at
least 0.5 to the corresponding template window, and such a pair collides with probability ``recall``.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from scanledger.llm.frames import with_struct_fields
from scanledger.llm.license_templates import (
    TEMPLATES,
    LICENSE_CATEGORIES,
    LicenseTemplate,
)
from scanledger.llm.minhash import Banding, sliding_minima
from scanledger.llm.tasks import Columns, CachedBroadcast, apply_text_udf
from scanledger.llm.words import ALPHANUMERIC, HashSet, TokenizedTexts

_WINDOW_SIZES = (16, 8, 4, 2, 1)
_SCAN_SCHEMA = (
    "licenses array<string>, license_use string, "
    "license_matches array<struct<license: string, containment: double, start: long, end: long>>"
)


class Windowing(NamedTuple):
    """Sliding windows of ``size`` shingles with 50% overlap. ``size`` must be a power of two."""

    shingle_words: int
    size: int

    @property
    def stride(self) -> int:
        return max(self.size // 2, 1)

    def least_similarity(self, num_shingles: int, containment: float) -> float:
        """Return a lower bound on the similarity of a match's best window, or 0 if no window is guaranteed to fit."""
        num_disjoint_windows = (num_shingles + 1 - self.stride) // self.size
        if num_disjoint_windows < 1:
            return 0
        max_missing = (
            num_shingles - math.ceil(containment * num_shingles - 1e-9)
        ) // num_disjoint_windows
        return max(self.size - max_missing, 0) / (self.size + max_missing)

    def minima(self, values: np.ndarray) -> np.ndarray:
        """Return the minimum value in each window."""
        for _ in range(self.stride.bit_length() - 1):
            values = np.minimum(values[:-1:2], values[1::2])
        return sliding_minima(values, self.size // self.stride)


class TemplateMatch(NamedTuple):
    """A span of words matching a template, with counts of ``found`` and ``missing`` template shingles."""

    template: int
    found: int
    missing: int
    first: int
    end: int


class LicenseIndex:
    """LSH index over all template windows, with each template's shingles for verifying candidates."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        shingle_words: int = 5,
        containment: float = 0.8,
        recall: float = 0.999,
    ):
        self.templates = list(templates)
        self._containment = containment
        self._shingles = []
        self._shapes = []
        templates_by_windowing = defaultdict(list)
        for template_idx, template in enumerate(templates):
            words = TokenizedTexts([template.text.encode()], ALPHANUMERIC)
            if not len(words) or template.use not in LICENSE_CATEGORIES:
                raise ValueError(
                    f"The template for {template.license} needs words and one of the uses {LICENSE_CATEGORIES}"
                )
            width = min(shingle_words, len(words))
            self._shingles.append(set(_shingles(words.spelled(0, len(words)), width)))
            self._shapes.append((width, len(words)))
            for size in _WINDOW_SIZES:
                similarity = Windowing(width, size).least_similarity(
                    len(words) + 1 - width, containment
                )
                if similarity >= 0.5:
                    templates_by_windowing[Windowing(width, size)].append(
                        (template_idx, words, similarity)
                    )
                    break
        self._tables = {
            windowing: _build_lsh_table(windowing, group, recall)
            for windowing, group in templates_by_windowing.items()
        }

    def matches(self, words: TokenizedTexts) -> list[TemplateMatch]:
        """Return matches in text order. Where matches mostly overlap, keep the highest ``found - missing``."""
        verified = {
            match
            for candidate in set(self._candidates(words))
            if (match := self._verify(words, *candidate))
        }
        is_covered = np.zeros(len(words), bool)
        selected = []
        for match in sorted(
            verified, key=lambda match: (match.missing - match.found, match)
        ):
            if is_covered[match.first : match.end].mean() <= 0.5:
                is_covered[match.first : match.end] = True
                selected.append(match)
        return sorted(selected, key=lambda match: match.first)

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield the template index, text index and implied start position for each band key collision."""
        for windowing, (banding, template_keys, locations) in self._tables.items():
            keys = banding.keys(
                words.sliding_hashes(windowing.shingle_words), windowing.minima
            )
            for key_idx, entries in template_keys.find(keys.ravel()):
                position = key_idx % keys.shape[1] * windowing.stride
                for template_idx, offset in locations[entries].tolist():
                    yield template_idx, int(words.owner[position]), position - offset

    def _verify(
        self, words: TokenizedTexts, template_idx: int, text_idx: int, start: int
    ) -> TemplateMatch | None:
        template_shingles, (width, length) = (
            self._shingles[template_idx],
            self._shapes[template_idx],
        )
        # Inserted words make a match longer than its template, so pad the search range on both sides.
        search_start = max(start - length // 4, int(words.bounds[text_idx]))
        search_end = min(start + length + length // 4, int(words.bounds[text_idx + 1]))
        text_shingles = list(_shingles(words.spelled(search_start, search_end), width))
        positions = [
            i
            for i, shingle in enumerate(text_shingles, search_start)
            if shingle in template_shingles
        ]
        num_found = len(template_shingles.intersection(text_shingles))
        if num_found / len(template_shingles) < self._containment:
            return None
        return TemplateMatch(
            template_idx,
            num_found,
            len(template_shingles) - num_found,
            positions[0],
            positions[-1] + width,
        )


def scan_licenses(documents: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Scan each full text and add sorted ``licenses``, the most restrictive ``license_use`` and ``license_matches``.

    Each match reports the fraction of the template it contains and its span in code points. Ties go to the
    template listed first. Texts with no match, including null or empty ones, get empty lists and a null
    ``license_use``. No shuffle is needed. Duplicate rows are preserved, and empty input gives empty output.
    """
    broadcast_index = CachedBroadcast(documents.sparkSession, index or LicenseIndex())
    return with_struct_fields(
        documents, apply_text_udf(partial(_scan_texts, broadcast_index), _SCAN_SCHEMA)
    )


def _shingles(words: list[bytes], width: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[i:] for i in range(width)))


def _build_lsh_table(
    windowing: Windowing,
    templates: list[tuple[int, TokenizedTexts, float]],
    recall: float,
) -> tuple:
    """Return the tuned banding, the band keys of every template window, and each key's template index and offset."""
    banding = Banding.tuned(min(similarity for *_, similarity in templates), recall)
    keys, locations = [], []
    for template_idx, words, _ in templates:
        template_keys = banding.keys(
            words.sliding_hashes(windowing.shingle_words),
            partial(sliding_minima, width=windowing.size),
        )
        keys.append(template_keys.ravel())
        locations += [
            (template_idx, offset) for offset in range(template_keys.shape[1])
        ] * banding.bands
    return banding, HashSet(np.concatenate(keys)), np.array(locations)


def _scan_texts(shared: CachedBroadcast[LicenseIndex], texts: list[bytes]) -> Columns:
    index = shared.value
    words = TokenizedTexts(texts, ALPHANUMERIC)
    matches = index.matches(words)
    matches_by_text = [[] for _ in texts]
    categories_by_text = [set() for _ in texts]
    char_offsets = words.characters(
        *np.array([(match.first, match.end) for match in matches], np.int64)
        .reshape(-1, 2)
        .T
    )
    for match, start, end in zip(matches, *char_offsets):
        template = index.templates[match.template]
        text_idx = words.owner[match.first]
        containment = match.found / (match.found + match.missing)
        matches_by_text[text_idx].append(
            {
                "license": template.license,
                "containment": containment,
                "start": start,
                "end": end,
            }
        )
        categories_by_text[text_idx].add(template.use)
    return {
        "licenses": [
            sorted({match["license"] for match in text_matches})
            for text_matches in matches_by_text
        ],
        "license_use": [
            max(categories, key=LICENSE_CATEGORIES.index, default=None)
            for categories in categories_by_text
        ],
        "license_matches": matches_by_text,
    }

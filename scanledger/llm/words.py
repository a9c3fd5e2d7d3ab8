"""Tokenize a batch of texts into flat word arrays for vectorized n-gram hashing."""

from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

WHITE_SPACE = b" \t\n\v\f\r"

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Byte translation tables that map every separator to a space. Lowercasing applies to A-Z only.
AS_WRITTEN = _build_translation_table(WHITE_SPACE)
LOWER_CASE = AS_WRITTEN.lower()
ALPHANUMERIC = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
).lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one array."""
    return np.repeat(starts + counts - np.cumsum(counts), counts) + np.arange(
        counts.sum()
    )


def word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each short byte range. ``data`` needs eight bytes of padding after the last range.

    The first and last eight bytes fully cover words of up to 16 bytes, so only longer words need a loop.
    """
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    lengths = ends - starts
    hashes = uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    over_8_bytes = np.flatnonzero(lengths > 8)
    hashes[over_8_bytes] = (
        mix64(hashes[over_8_bytes]) ^ uint64_view[ends[over_8_bytes] - 8]
    )
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    byte_ranges = zip(starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist())
    hashes[over_16_bytes] = np.array(
        [xxh3_64_intdigest(data[start:end]) for start, end in byte_ranges], np.uint64
    )
    return mix64(hashes + lengths.astype(np.uint64) * np.uint64(_BASE))


class TokenizedTexts:
    """The words of a batch of UTF-8 texts, indexed consecutively across all texts.

    Text ``i`` contains words ``bounds[i]`` up to ``bounds[i + 1]``. Word ``j`` belongs to text
    ``owner[j]`` and spans byte offsets ``starts[j]`` up to ``ends[j]`` of ``raw``. Ends are exclusive.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self.raw = b"\n".join([b"", *texts, b" " * 8])
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self._translated = self.raw.translate(translation_table)
        is_word_byte = np.frombuffer(self._translated, np.uint8) != ord(" ")
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = edges[::2] + 1
        self.ends = edges[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def spelled(self, start: int, end: int) -> list[bytes]:
        """Return the normalized words in the index range ``[start, end)``."""
        return self._translated[self.starts[start] : self.ends[end - 1]].split()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each normalized word."""
        return word_hashes(self._translated, self.starts, self.ends)

    def range_hashes(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Compute a position-independent polynomial hash of each word range."""
        prefix_sums, inverse_powers = self._polynomial
        return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]

    def sliding_hashes(self, width: int) -> np.ndarray:
        """Compute the rolling hash of every ``width``-word window, including those that cross text boundaries."""
        return self.range_hashes(
            slice(0, max(len(self) + 1 - width, 0)), slice(width, None)
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window contained in a single text."""
        end_text_indices = self.owner[width - 1 :]
        return np.flatnonzero(self.owner[: len(end_text_indices)] == end_text_indices)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every ``width``-word window contained in a single text."""
        starts = self.window_starts(width)
        return starts, self.sliding_hashes(width)[starts]

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end word indices of each line that contains a word."""
        newline_offsets = np.flatnonzero(np.frombuffer(self.raw, np.uint8) == ord("\n"))
        line_bounds = np.unique(np.searchsorted(self.starts, newline_offsets))
        return line_bounds[:-1], line_bounds[1:]

    def covered(self, starts: Sequence[int], ends: Sequence[int]) -> np.ndarray:
        """Return a boolean mask of the words covered by any of the ranges."""
        start_counts, end_counts = (
            np.bincount(np.asarray(indices, np.int64), minlength=len(self) + 1)
            for indices in (starts, ends)
        )
        return np.cumsum(start_counts - end_counts)[:-1] > 0

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.bincount(self.owner[mask], minlength=len(self.counts))

    def stretches(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end indices of each maximal run of words selected by ``mask`` within a text."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def characters(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to zero-based start and end code point offsets within their texts."""
        text_start, char_start, char_end = (
            byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)
            for byte_offsets in (
                self.text_starts[self.owner[starts]],
                self.starts[starts],
                self.ends[ends - 1],
            )
        )
        return char_start - text_start, char_end - text_start

    def spans(self, mask: np.ndarray) -> list[list[dict[str, int]]]:
        """Convert a word mask to a list of spans per text, matching `SPANS_TYPE`."""
        starts, ends = self.stretches(mask)
        text_indices = self.owner[starts]
        spans = [[] for _ in self.counts]
        span_rows = np.column_stack(
            [
                text_indices,
                *self.characters(starts, ends),
                starts - self.bounds[text_indices],
                ends - starts,
            ]
        )
        for text_index, start, end, first_word, n_words in span_rows.tolist():
            spans[text_index].append(
                {
                    "start": start,
                    "end": end,
                    "first_word": first_word,
                    "n_words": n_words,
                }
            )
        return spans

    def marked_by(self, spans: Sequence[Iterable[dict] | None]) -> np.ndarray:
        """Convert each text's spans, given by ``first_word`` and ``n_words``, to a word mask."""
        ranges = [
            (
                word_offset + span["first_word"],
                word_offset + span["first_word"] + span["n_words"],
            )
            for word_offset, text_spans in zip(self.bounds.tolist(), spans)
            for span in text_spans or ()
        ]
        return self.covered(*np.array(ranges, np.int64).reshape(-1, 2).T)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.full(len(self) + 1, base, np.uint64).cumprod()
            for base in (_BASE, _BASE_INVERSE)
        )
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * powers[:-1], out=prefix_sums[1:])
        return prefix_sums, inverse_powers

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self.raw, np.uint8) >> 6 == 0b10)


# Text spans: the code point range ``[start, end)`` and the matching word range. All offsets are zero-based.
SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, n_words: long>>"


def remove_spans(text: str, spans: Sequence[dict[str, int]]) -> str:
    """Remove sorted spans from a text. A gap becomes a newline if it contained or bordered one, else a space."""
    whitespace = WHITE_SPACE.decode()
    parts, gap_start = [], 0
    for start, end in zip(
        [0, *(span["end"] for span in spans)],
        [*(span["start"] for span in spans), len(text)],
    ):
        if start:
            start = end - len(text[start:end].lstrip(whitespace))
        part = text[start:end].rstrip(whitespace) if end < len(text) else text[start:]
        if part:
            parts += ["\n" if "\n" in text[gap_start:start] else " ", part]
            gap_start = start + len(part)
    return "".join(parts[1:])


class HashSet:
    """Sorted 64-bit hashes with a prefilter on their leading bits that rejects most non-members in one lookup."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        prefix_bits = min(len(hashes).bit_length() + 6, 26)
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[(hashes >> self._shift).view(np.int64)] = True

    def find(self, hashes: np.ndarray) -> Iterable[tuple[int, np.ndarray]]:
        """Yield the index of each query hash found in the set, with its indices in the original array."""
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        low, high = (
            np.searchsorted(self._sorted, hashes[candidates], side)
            for side in ("left", "right")
        )
        matches = np.column_stack([candidates, low, high])[low < high]
        return (
            (index, self._order[start:end]) for index, start, end in matches.tolist()
        )

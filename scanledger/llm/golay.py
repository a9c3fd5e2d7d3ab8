"""Fuzzy matching keys for 64-bit fingerprints, based on the perfect (23, 12, 7) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords, so decoding maps nearby
words to the same 12-bit index unless they straddle a decoding boundary. A boundary word, at distance 3
from its codeword, decodes to one of five others when one more bit flips (Berkovich and El-Qawasmeh,
2000). Two words within distance 2 are each one bit flip from an intermediate word, so they share a key
if each uses the indexes of all its single-bit flips as keys.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_CHECK_BITS = WORD_BITS - INDEX_BITS
_NEIGHBOURS = 5

# Shift and width of a fingerprint's three segments. Each is zero-padded to a 23-bit word.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (_GENERATOR << shift)
    return words


def _error_patterns(*weights: int) -> np.ndarray:
    bit_positions = (
        bits for weight in weights for bits in combinations(range(WORD_BITS), weight)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_positions])


class GolayCode:
    """Golay decoder backed by syndrome lookup tables. A codeword's index is its upper 12 bits."""

    def __init__(self):
        self._checks = _compute_syndromes(np.arange(1 << INDEX_BITS) << _CHECK_BITS)
        correctable_errors = _error_patterns(0, 1, 2, 3)
        four_bit_errors = _error_patterns(4)
        self._nearest = (
            correctable_errors[np.argsort(_compute_syndromes(correctable_errors))]
            >> _CHECK_BITS
        )
        self._on_border = np.isin(
            np.arange(1 << _CHECK_BITS), _compute_syndromes(four_bit_errors)
        )
        self._others = np.zeros((1 << _CHECK_BITS, _NEIGHBOURS), np.int64)
        self._others[self._on_border] = (
            four_bit_errors[np.argsort(_compute_syndromes(four_bit_errors))].reshape(
                -1, _NEIGHBOURS
            )
            >> _CHECK_BITS
        )

    def decode(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's nearest codeword index, a boundary flag and, if flagged, its five neighbouring indexes."""
        data_bits = words >> _CHECK_BITS
        syndromes = self._checks[data_bits] ^ (words & ((1 << _CHECK_BITS) - 1))
        return (
            data_bits ^ self._nearest[syndromes],
            self._on_border[syndromes],
            data_bits[:, None] ^ self._others[syndromes],
        )

    def keys(
        self, fingerprints: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Generate up to 33 keys per fingerprint, returned as parallel arrays of keys and fingerprints.

        Any two fingerprints within ``max_distance`` share a key. Each segment is excluded in turn, and
        the other two are decoded together. With up to four differing bits, excluding the segment with
        the most differences leaves at most two. With up to two, at least one segment matches exactly,
        so the key also includes the excluded segment, which widens it from 24 to 45 bits.
        """
        segments = [
            fingerprints >> shift & ((1 << width) - 1) for shift, width in _SEGMENTS
        ]
        decoded = [self.decode(segment) for segment in segments]
        keys, key_fingerprints = [], []
        for excluded_idx, segment in enumerate(segments):
            prefix = (
                (segment << 2) * (max_distance <= 2) | excluded_idx
            ) << 2 * INDEX_BITS
            pair = decoded[:excluded_idx] + decoded[excluded_idx + 1 :]
            base_keys = prefix | pair[0][0] << INDEX_BITS | pair[1][0]
            keys.append(base_keys)
            key_fingerprints.append(fingerprints)
            for shift, (index, on_boundary, neighbours) in zip((INDEX_BITS, 0), pair):
                keys.append(
                    (base_keys[:, None] ^ (index[:, None] ^ neighbours) << shift)[
                        on_boundary
                    ].ravel()
                )
                key_fingerprints.append(fingerprints[on_boundary].repeat(_NEIGHBOURS))
        return np.concatenate(keys), np.concatenate(key_fingerprints)

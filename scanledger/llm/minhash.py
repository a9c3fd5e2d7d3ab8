"""MinHash LSH (Broder, 1997): band keys whose collision probability rises steeply with Jaccard similarity."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from scanledger.llm.words import mix64


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme with ``bands`` keys per set, each combining ``rows`` MinHash values."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int = 64) -> "Banding":
        """Choose the longest bands that reach ``recall`` at the given Jaccard similarity, to minimize false positives.

        Recall takes priority: ``max_hashes`` is exceeded if even single-row bands need more hashes.
        """
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError(
                f"Cannot reach a recall of {recall} at a similarity of {similarity}"
            )
        if similarity == 1:
            return cls(1, 2)
        options = [
            cls(math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows))), rows)
            for rows in range(1, max_hashes + 1)
        ]
        return next(
            (
                option
                for option in reversed(options)
                if option.bands * option.rows <= max_hashes
            ),
            options[0],
        )

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a band key."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(
        self, shingles: np.ndarray, reduce_min: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Compute a 64-bit key per band and set. ``reduce_min`` reduces per-shingle values to each set's minimum."""
        hashes = (mix64(shingles) >> np.uint64(32)).astype(np.uint32)
        multipliers = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ).astype(np.uint32) | np.uint32(1)
        keys = []
        for band, band_multipliers in enumerate(
            multipliers.reshape(self.bands, self.rows), start=1
        ):
            key = np.array([band], np.uint64)
            for multiplier in band_multipliers:
                key = (key + reduce_min(hashes * multiplier)) * np.uint64(
                    0x9E3779B97F4A7C15 + 2 * band
                )
            keys.append(key)
        return np.array(keys)


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values by repeatedly doubling the window size."""
    window_size = 1
    while step := min(window_size, width - window_size):
        values = np.minimum(values[:-step], values[step:])
        window_size = window_size + step
    return values

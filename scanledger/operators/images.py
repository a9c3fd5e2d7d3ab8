"""Preprocess page images for OCR. Each page is processed with NumPy in the task that reads it."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, pmod, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from scanledger.operators.ocr import format_error_or_raise

PAGE_KEY = ("doc_id", "page_no")

# RGB weights for grayscale conversion, in thousandths (ITU-R BT.601).
LUMA_WEIGHTS = (299, 587, 114)
BLANK_CONTRAST_THRESHOLD = 8
DARK_MEAN_THRESHOLD = 128

_GREY_LEVELS = 256

# Keys are hashed into this many buckets, which bounds the broadcast size regardless of the number of duplicates.
_KEY_BUCKETS = 1 << 23

# Takes PDF bytes and a resolution, and yields each page as a grayscale or RGB array.
Renderer = Callable[[bytes, int], Iterable[np.ndarray]]
# Takes a page as a grayscale array and returns its text.
Engine = Callable[..., str]


def to_grey(page: np.ndarray) -> np.ndarray:
    """Convert a grayscale or RGB page to a height x width grayscale array, rounding half up."""
    if page.ndim == 2 or page.shape[2] == 1:
        return page.reshape(page.shape[:2])
    return ((page @ np.array(LUMA_WEIGHTS, np.int32) + 500) // 1000).astype(np.uint8)


def otsu_threshold(grey: np.ndarray) -> int:
    """Return the lowest threshold that maximizes between-class variance (Otsu, 1979), or 0 for a uniform page."""
    counts = np.bincount(grey.ravel(), minlength=_GREY_LEVELS)
    cum_counts = np.cumsum(counts)
    cum_sums = np.cumsum(counts * np.arange(_GREY_LEVELS))
    levels = np.flatnonzero(counts)[:-1]
    if not levels.size:
        return 0
    n_dark = cum_counts[levels]
    n_light = grey.size - cum_counts[levels]
    scores = (
        (cum_sums[levels] / n_dark - (cum_sums[-1] - cum_sums[levels]) / n_light) ** 2
        * n_dark
        * n_light
    )

    def exact_score(level: int) -> Fraction:
        n_below = int(cum_counts[level])
        return Fraction(
            (int(cum_sums[level]) * grey.size - int(cum_sums[-1]) * n_below) ** 2,
            n_below * (grey.size - n_below),
        )

    # Shortlist candidates in floating point, then break ties with exact arithmetic.
    return int(max(levels[scores >= scores.max() * (1 - 1e-9)], key=exact_score))


def binarize(grey: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the Otsu threshold and the binarized page: 255 above the threshold and 0 elsewhere."""
    threshold = otsu_threshold(grey)
    return threshold, (grey > threshold).astype(np.uint8) * 255


@dataclass(frozen=True)
class ScanRecognizer:
    """Recognizer for real scans. Renders each page, optionally binarizes it and runs OCR with the given settings."""

    renderer: Renderer
    engine: Engine

    def __call__(
        self, content: bytes, dpi: int = 300, binarized: bool = True, **settings: object
    ) -> Iterator[str]:
        for page in map(to_grey, self.renderer(content, dpi)):
            yield self.engine(binarize(page)[1] if binarized else page, **settings)


def deduplicate_pages(images: DataFrame) -> DataFrame:
    """Deduplicate pages by `PAGE_KEY`.

    Duplicates are detected from the keys alone, and only pages in hash buckets with a duplicate are shuffled.
    """
    bucket = pmod(xxhash64(*PAGE_KEY), _KEY_BUCKETS)
    duplicates = (
        images.groupBy(*PAGE_KEY)
        .count()
        .where("count > 1")
        .select(bucket.alias("repeated_lot"))
        .distinct()
    )
    duplicate_buckets = broadcast(duplicates)
    join_condition = bucket == col("repeated_lot")
    deduplicated = images.join(
        duplicate_buckets, join_condition, "left_semi"
    ).dropDuplicates(list(PAGE_KEY))
    return images.join(duplicate_buckets, join_condition, "left_anti").union(
        deduplicated
    )


def binarize_pages(images: DataFrame) -> DataFrame:
    """Return each binarized page with its ``threshold`` and ``white_pixels``, all null for an invalid image."""
    fields = {
        "width": pa.int32(),
        "height": pa.int32(),
        "threshold": pa.int32(),
        "white_pixels": pa.int64(),
    }
    return _map_page_images(
        deduplicate_pages(images),
        _binarize_to_record,
        {**fields, "pixels": pa.binary()},
    )


def check_page_quality(images: DataFrame) -> DataFrame:
    """Return each page's ``mean_grey``, ``contrast`` and ``verdict`` (invalid, blank, dark or ok)."""
    verdict = (
        when(col("mean_grey").isNull(), "invalid")
        .when(col("contrast") < BLANK_CONTRAST_THRESHOLD, "blank")
        .when(col("mean_grey") < DARK_MEAN_THRESHOLD, "dark")
        .otherwise("ok")
    )
    stats = _map_page_images(
        images,
        _compute_grayscale_stats,
        {"mean_grey": pa.float64(), "contrast": pa.float64()},
    )
    return stats.dropDuplicates(list(PAGE_KEY)).withColumn("verdict", verdict)


def recognize_images(images: DataFrame, engine: Engine) -> DataFrame:
    """Binarize pre-rendered pages and run OCR, returning each page's ``text`` or an ``error``."""

    def run_ocr(grey: np.ndarray) -> dict:
        try:
            return {"text": engine(binarize(grey)[1])}
        except Exception as error:
            return {"error": format_error_or_raise(error)}

    pages = _map_page_images(
        deduplicate_pages(images), run_ocr, {"text": pa.string(), "error": pa.string()}
    )
    return pages.withColumn(
        "error", coalesce("error", when(col("text").isNull(), "invalid image"))
    )


def _binarize_to_record(grey: np.ndarray) -> dict:
    threshold, page = binarize(grey)
    height, width = page.shape
    n_white = np.count_nonzero(page)
    return {
        "width": width,
        "height": height,
        "threshold": threshold,
        "white_pixels": n_white,
        "pixels": page.tobytes(),
    }


def _compute_grayscale_stats(grey: np.ndarray) -> dict:
    counts = np.bincount(grey.ravel(), minlength=_GREY_LEVELS)
    levels = np.arange(_GREY_LEVELS)
    total = int(counts @ levels)
    sum_squares = int(counts @ levels**2)
    return {
        "mean_grey": total / grey.size,
        "contrast": ((sum_squares * grey.size - total**2) / grey.size**2) ** 0.5,
    }


def _map_page_images(
    images: DataFrame,
    page_fn: Callable[[np.ndarray], dict],
    fields: dict[str, pa.DataType],
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.string(), "page_no": pa.int32(), **fields})

    def process_row(
        doc_id: str,
        page_no: int,
        width: int,
        height: int,
        channels: int,
        pixels: bytes | None,
    ) -> dict:
        row = {"doc_id": doc_id, "page_no": page_no}
        if (
            width > 0
            and height > 0
            and channels in (1, 3)
            and len(pixels or b"") == width * height * channels
        ):
            row |= page_fn(
                to_grey(
                    np.frombuffer(pixels, np.uint8).reshape(height, width, channels)
                )
            )
        return row

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [process_row(**row.as_py()) for row in batch.to_struct_array()], schema
            )

    input_df = images.select(*PAGE_KEY, "width", "height", "channels", "pixels")
    return input_df.mapInArrow(process_batches, from_arrow_schema(schema))

"""Renderers for PDF and Netpbm scans, and a Tesseract OCR engine.

Poppler and Tesseract require the ``pdf2image`` and ``pytesseract`` packages on the executors. Both are
imported lazily, so the rest of the library works without them.
"""

import re
from collections.abc import Iterator

import numpy as np

from scanledger.operators.images import ScanRecognizer
from scanledger.operators.ocr import RecognizerUnavailable

# Header of a binary greyscale (P5) or RGB (P6) Netpbm image with one byte per channel.
_NETPBM_HEADER = re.compile(rb"P([56])\n([1-9]\d{0,8}) ([1-9]\d{0,8})\n255\n")


def render_netpbm(content: bytes, dpi: int) -> Iterator[np.ndarray]:
    """Yield each page of a file of concatenated Netpbm images. ``dpi`` is ignored, as it is fixed at scan time."""
    offset = 0
    while offset < len(content):
        header = _NETPBM_HEADER.match(content, offset)
        if not header:
            raise ValueError(f"no image at byte {offset}")
        shape = int(header[3]), int(header[2]), 1 if header[1] == b"5" else 3
        offset = header.end() + shape[0] * shape[1] * shape[2]
        if offset > len(content):
            raise ValueError("image cut short")
        yield np.frombuffer(content[header.end() : offset], np.uint8).reshape(shape)


def render_with_poppler(content: bytes, dpi: int) -> Iterator[np.ndarray]:
    """Yield each PDF page as an RGB array, rendering one at a time to limit memory use on long documents."""
    import pdf2image

    try:
        page_count = pdf2image.pdfinfo_from_bytes(content)["Pages"]
    except pdf2image.exceptions.PopplerNotInstalledError as error:
        raise RecognizerUnavailable(
            "Poppler is not installed on this executor"
        ) from error
    for page_number in range(1, page_count + 1):
        (page,) = pdf2image.convert_from_bytes(
            content, dpi=dpi, first_page=page_number, last_page=page_number
        )
        yield np.asarray(page)


def read_with_tesseract(
    page: np.ndarray, language: str = "fra", options: str = "--oem 3 --psm 6"
) -> str:
    """Run OCR on a page. The defaults treat it as one uniform block of French text, which keeps table rows intact."""
    import pytesseract

    try:
        return pytesseract.image_to_string(page, lang=language, config=options)
    except pytesseract.TesseractNotFoundError as error:
        raise RecognizerUnavailable(
            "Tesseract is not installed on this executor"
        ) from error


tesseract = ScanRecognizer(render_with_poppler, read_with_tesseract)

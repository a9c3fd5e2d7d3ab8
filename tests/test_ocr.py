"""Tests for text recognition, page image processing and resumable OCR runs. All documents are synthetic."""

import hashlib
import os
import statistics
import sys
from datetime import timedelta
from fractions import Fraction
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext

from scanledger import engines
from scanledger.operators import images, ocr, ocr_history
from scanledger.plans import end_to_end, resumes, scans
from scanledger.sources.outputs import Output, open_output
from scanledger.streaming import jobs as streams
from tests.support import (
    NOON,
    assert_matches_reference_sql,
    assert_same_rows,
    read_rows,
    collect_sorted_rows,
    table,
    write_tables,
)


def logging_recognizer(log_path, stop_at: bytes | None = None):
    """Return a plain-text recognizer that logs each document it processes."""
    log_path.write_text("")

    def recognize(content: bytes) -> list[str]:
        if content == stop_at:
            raise ocr.RecognizerUnavailable("stopped")
        with log_path.open("a") as file:
            file.write(content.hex() + "\n")
        return ocr.read_text_pages(content)

    return recognize


def read_logged_documents(log_path) -> list[bytes]:
    return sorted(map(bytes.fromhex, log_path.read_text().splitlines()))


def test_mid_document_failure_discards_all_its_pages(spark):
    def recognize(content: bytes, language: str):
        for char in content.decode():
            if char == "!":
                raise OSError("torn page")
            yield f"{language}:{char}"

    files_df = table(
        spark,
        "scan_files",
        [{"object_key": key, "content": key.encode()} for key in ("ab", "c!", "")],
    )
    pages_df = ocr.recognize_pages(files_df, recognize, {"language": "fra"})
    successful_rows = [("ab", 1, "fra:a"), ("ab", 2, "fra:b")]
    assert (
        collect_sorted_rows(
            ocr.handle_failures(pages_df, "skip"), "doc_id", "page_no", "text"
        )
        == successful_rows
    )
    all_rows = collect_sorted_rows(
        ocr.handle_failures(pages_df, "keep"), "doc_id", "page_no", "text"
    )
    assert all_rows == [
        ("", 0, "Erreur: no pages"),
        *successful_rows,
        ("c!", 0, "Erreur: torn page"),
    ]
    with pytest.raises(Exception, match="Could not recognize c!: torn page"):
        ocr.handle_failures(pages_df.filter("doc_id != ''"), "fail").count()
    with pytest.raises(ValueError, match="policy"):
        ocr.handle_failures(pages_df, "ignore")


def test_task_retry_after_worker_crash_does_not_fail_or_duplicate_documents(spark, odd):
    def recognize(content: bytes) -> list[str]:
        if not content and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return ocr.read_text_pages(content)

    assert_matches_reference_sql(
        "incremental_ocr", scans.incremental_ocr(spark, odd, recognizer=recognize), odd
    )


def test_verify_text_dump_flags_documents_split_by_spurious_marker(spark, tmp_path):
    contents = {
        "facture/a.pdf": b" one\r\n\f\ftwo",
        "facture/b.pdf": b"top\n===== c.pdf - Page 1 =====\nrest",
    }
    data_dir = write_tables(
        tmp_path,
        scan_files=[
            {"object_key": key, "content": value} for key, value in contents.items()
        ],
    )
    assert collect_sorted_rows(scans.verify_text_dump(spark, data_dir)) == [
        ("c.pdf", 0, 1, False),
        ("facture/a.pdf", 3, 3, True),
        ("facture/b.pdf", 1, 1, False),
    ]


def reference_grey_levels(image: dict) -> list[int] | None:
    pixels = image["pixels"] or b""
    channels = image["channels"]
    if min(image["width"], image["height"]) <= 0 or channels not in (1, 3):
        return None
    if len(pixels) != image["width"] * image["height"] * channels:
        return None
    if channels == 1:
        return list(pixels)
    return [
        int(Fraction(299 * r + 587 * g + 114 * b, 1000) + Fraction(1, 2))
        for r, g, b in zip(*[iter(pixels)] * 3)
    ]


def reference_otsu_threshold(grey_levels: list[int]) -> int:
    values = np.array(grey_levels)

    def score_threshold(threshold: int) -> Fraction:
        dark = values[values <= threshold]
        light = values[values > threshold]
        if not dark.size or not light.size:
            return Fraction(0)
        return (
            dark.size
            * light.size
            * (
                Fraction(int(dark.sum()), dark.size)
                - Fraction(int(light.sum()), light.size)
            )
            ** 2
        )

    return max(range(256), key=score_threshold)


def read_grey_pages(data_dir: str) -> dict[tuple, list[int] | None]:
    return {
        (image["doc_id"], image["page_no"]): reference_grey_levels(image)
        for image in read_rows(data_dir, "page_images")
    }


def test_binarization_matches_brute_force_otsu(spark, any_tables):
    expected = []
    for key, grey_levels in read_grey_pages(any_tables).items():
        threshold = grey_levels and reference_otsu_threshold(grey_levels)
        binarized = grey_levels and bytes(
            255 * (level > threshold) for level in grey_levels
        )
        expected.append(
            (
                *key,
                threshold,
                binarized and binarized.count(255),
                binarized and hashlib.sha256(binarized).hexdigest(),
            )
        )
    assert_same_rows(scans.binarize_pages(spark, any_tables).collect(), expected)


def test_image_screening_matches_reference_statistics(spark, any_tables):
    expected = []
    for key, grey_levels in read_grey_pages(any_tables).items():
        mean, contrast = (
            (statistics.fmean(grey_levels), statistics.pstdev(grey_levels))
            if grey_levels
            else (None, None)
        )
        status = (
            "invalid"
            if not grey_levels
            else "blank" if contrast < 8 else "dark" if mean < 128 else "ok"
        )
        expected.append((*key, mean, contrast, status))
    assert_same_rows(scans.screen_page_images(spark, any_tables).collect(), expected)


def test_engine_receives_binarized_pdfs_and_images(spark, tmp_path):
    def render(content: bytes, dpi: int):
        assert dpi == 300
        return [
            np.repeat(np.frombuffer(page, np.uint8), 3).reshape(1, -1, 3)
            for page in content.split()
        ]

    def recognize_page(page: np.ndarray) -> str:
        return "".join({0: "#", 255: "."}[level] for level in page.ravel())

    image = {
        "doc_id": "b.pdf",
        "page_no": 1,
        "width": 3,
        "height": 1,
        "channels": 1,
        "pixels": bytes([9, 1, 8]),
    }
    data_dir = write_tables(
        tmp_path,
        scan_files=[
            {"object_key": "a.pdf", "content": b"azby 91"},
            {"object_key": "c.pdf", "content": b""},
        ],
        page_images=[image, image, {**image, "page_no": 2, "pixels": None}],
    )
    assert collect_sorted_rows(
        scans.ocr_scanned_pdfs(spark, data_dir, renderer=render, engine=recognize_page)
    ) == [
        ("image", "b.pdf", 1, ".#.", None),
        ("image", "b.pdf", 2, None, "invalid image"),
        ("pdf", "a.pdf", 1, "#.#.", None),
        ("pdf", "a.pdf", 2, ".#", None),
        ("pdf", "c.pdf", 0, None, "no pages"),
    ]


def test_engine_error_fails_page_but_missing_dependency_fails_job(spark):
    def make_failing_engine(error: Exception):
        def engine(page: np.ndarray) -> str:
            raise error

        return engine

    image = {
        "doc_id": "a.pdf",
        "page_no": 1,
        "width": 1,
        "height": 1,
        "channels": 1,
        "pixels": b"x",
    }
    pages_df = table(spark, "page_images", [image])
    assert collect_sorted_rows(
        images.recognize_images(pages_df, make_failing_engine(TimeoutError())), "error"
    ) == [("TimeoutError",)]
    with pytest.raises(Exception, match="no engine"):
        images.recognize_images(
            pages_df, make_failing_engine(ImportError("no engine"))
        ).collect()


def test_tesseract_runs_per_page_and_defaults_to_french(monkeypatch):
    fake_pdf2image = SimpleNamespace(
        pdfinfo_from_bytes=lambda content: {"Pages": 2},
        convert_from_bytes=lambda content, dpi, first_page, last_page: [
            np.zeros((dpi, first_page, 3), np.uint8)
        ],
    )
    fake_pytesseract = SimpleNamespace(
        image_to_string=lambda page, lang, config: f"{page.shape} {lang} {config}"
    )
    monkeypatch.setitem(sys.modules, "pdf2image", fake_pdf2image)
    monkeypatch.setitem(sys.modules, "pytesseract", fake_pytesseract)
    assert list(engines.tesseract(b"")) == [
        "(300, 1) fra --oem 3 --psm 6",
        "(300, 2) fra --oem 3 --psm 6",
    ]
    assert (
        next(
            engines.tesseract(b"", dpi=200, binarized=False, language="eng", options="")
        )
        == "(200, 1) eng "
    )


def test_incremental_ocr_processes_only_new_changed_and_failed_scans(spark, tmp_path):
    log_path = tmp_path / "log"
    output_dir = str(tmp_path / "out")
    files = [
        {"object_key": f"{key}.pdf", "content": content}
        for key, content in zip("abc", (b"same", b"o\fld", b"\xff"))
    ]
    scans.incremental_ocr(
        spark,
        write_tables(tmp_path / "monday", scan_files=files),
        output_dir,
        backlog_before=None,
    )

    files[1] |= {"content": b"changed", "modified_at": NOON + timedelta(days=1)}
    updated_data_dir = write_tables(
        tmp_path / "tuesday",
        scan_files=[*files, {"object_key": "d.pdf", "content": b"new"}],
    )
    status_df = scans.incremental_ocr(
        spark, updated_data_dir, output_dir, logging_recognizer(log_path)
    )

    assert read_logged_documents(log_path) == [b"changed", b"new", b"\xff"]
    assert collect_sorted_rows(status_df) == [
        ("a.pdf", "done", 1, 1, 1),
        ("b.pdf", "done", 1, 1, 2),
        ("c.pdf", "failed", 0, 1, 2),
        ("d.pdf", "done", 1, 2, 1),
    ]
    pages_df = ocr_history.get_latest_pages(
        open_output(spark, output_dir).state.read("ocr_pages")
    )
    assert collect_sorted_rows(pages_df) == [
        ("a.pdf", 1, "same"),
        ("b.pdf", 1, "changed"),
        ("d.pdf", 1, "new"),
    ]


def test_incremental_ocr_on_folder_processes_only_new_files(spark, tmp_path):
    log_path = tmp_path / "log"
    scan_dir = tmp_path / "scan_files"
    scan_dir.mkdir()
    for name in ("a.pdf", "b.pdf"):
        (scan_dir / name).write_text(name)
        status_df = scans.incremental_ocr(
            spark, str(tmp_path), str(tmp_path), logging_recognizer(log_path), None
        )
        assert read_logged_documents(log_path) == [name.encode()]
    assert collect_sorted_rows(status_df, "object_key", "first_run") == [
        ("a.pdf", 1),
        ("b.pdf", 2),
    ]


def test_resumed_run_processes_only_remaining_documents(spark, tmp_path):
    log_path = tmp_path / "log"
    output_dir = str(tmp_path / "out")
    contents = [bytes([number * 8]) for number in range(10, 30)]
    data_dir = write_tables(
        tmp_path,
        scan_files=[
            {"object_key": f"{content.hex()}.pdf", "content": content}
            for content in contents
        ],
    )

    with pytest.raises(Exception, match="stopped"):
        scans.incremental_ocr(
            spark,
            data_dir,
            output_dir,
            logging_recognizer(log_path, stop_at=contents[-1]),
        )
    status_df = scans.incremental_ocr(
        spark, data_dir, output_dir, logging_recognizer(log_path)
    )

    assert read_logged_documents(log_path) == contents[-1:]
    assert collect_sorted_rows(status_df, "first_run", "attempts") == [(2, 1)] * len(
        contents
    )
    assert open_output(spark, output_dir).state.read("ocr_pages").count() == len(
        contents
    )


def test_checkpointed_documents_are_not_reprocessed_after_worker_crash(spark, tmp_path):
    def recognize(content: bytes) -> list[str]:
        return ocr.read_text_pages(content) if content != b"c" else os._exit(1)

    log_path = tmp_path / "log"
    output_dir = str(tmp_path / "out")
    data_dir = write_tables(
        tmp_path,
        scan_files=[
            {"object_key": f"{key}.pdf", "content": key.encode()} for key in "abc"
        ],
    )
    with pytest.raises(Exception, match="crashed"):
        scans.incremental_ocr(
            spark, data_dir, output_dir, recognize, None, save_every_seconds=0
        )
    scans.incremental_ocr(
        spark, data_dir, output_dir, logging_recognizer(log_path), None
    )
    assert read_logged_documents(log_path) == [b"c"]


@pytest.mark.parametrize(
    "job",
    [
        scans.ocr_scans_to_dump,
        scans.ocr_scans_to_csv,
        scans.verify_text_dump,
        scans.incremental_ocr,
        resumes.mine_resumes,
        end_to_end.scans_to_monthly_spend,
        streams.stream_ocr_daily_counts,
    ],
)
def test_ocr_jobs_pass_settings_to_recognizer(spark, tmp_path, job):
    def recognize(content: bytes, language: str = "fra") -> list[str]:
        (tmp_path / language).touch()
        return [""]

    files = [
        {"object_key": key, "content": b"x"} for key in ("cv/a.pdf", "facture/b.pdf")
    ]
    job(
        spark,
        write_tables(tmp_path, scan_files=files),
        recognizer=recognize,
        settings={"language": "eng"},
    )
    assert (tmp_path / "eng").exists() and not (tmp_path / "fra").exists()


def test_render_netpbm_splits_concatenated_images_and_rejects_malformed_input():
    grey = b"P5\n2 1\n255\nab"
    colour = b"P6\n1 1\n255\nabc"
    assert [page.tolist() for page in engines.render_netpbm(grey + colour, 300)] == [
        [[[97], [98]]],
        [[[97, 98, 99]]],
    ]
    for malformed in (grey[:-1], grey + b"x", b"P5\n0 1\n255\n"):
        with pytest.raises(ValueError, match="image"):
            list(engines.render_netpbm(malformed, 300))


def test_scans_to_monthly_spend_skips_completed_steps_on_rerun(spark, odd, tmp_path):
    def fail_write(name, df):
        raise ConnectionError("stopped")

    log_path = tmp_path / "log"
    output_dir = tmp_path / "out"
    with pytest.raises(ConnectionError):
        end_to_end.scans_to_monthly_spend(
            spark,
            odd,
            Output(spark, str(output_dir), SimpleNamespace(replace=fail_write)),
        )
    part_files_by_folder = {
        folder: set((output_dir / folder).glob("part-*"))
        for folder in ("ocr_dumps", "failed_documents", "mined_csv")
    }

    monthly_spend_df = end_to_end.scans_to_monthly_spend(
        spark, odd, str(output_dir), logging_recognizer(log_path)
    )
    assert_matches_reference_sql("scans_to_monthly_spend", monthly_spend_df, odd)
    assert read_logged_documents(log_path) == []
    assert all(
        part_files and part_files == set((output_dir / folder).glob("part-*"))
        for folder, part_files in part_files_by_folder.items()
    )

"""Tests for the machine learning jobs, which are evaluated on held-out rows."""

import json
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanledger.learning import tasks
from scanledger.learning.segments import fit_segments
from scanledger.plans import invoices
from scanledger.sources.inputs import read_table
from scanledger.workspace import stage
from tests.support import collect_sorted_rows, table, write_tables


def find_saved_model(output_dir: Path) -> Path:
    (model_path,) = (output_dir / "models").glob("[!.]*")
    return model_path


def test_most_common_vat_rate_breaks_ties_by_lowest_rate(spark):
    labels = {
        "tie": ["19 %", "19%", "7 %", "7 %", "0 %", "?"],
        "none": [None, ""],
        "": ["7 %"],
    }
    purchases_df = table(
        spark,
        "achat",
        [
            {"designation": name, "tva": rate}
            for name, rates in labels.items()
            for rate in rates
        ],
    )
    assert collect_sorted_rows(tasks.most_common_vat_rates(purchases_df)) == [
        ("none", None, 2),
        ("tie", 7, 1),
    ]


@pytest.mark.parametrize("sizes", [[1], [1, 2], [1, 2, 3]])
def test_segment_count_is_capped_by_distinct_points(spark, sizes):
    df = spark.createDataFrame(
        [(size, -5) for size in sizes] * 7, "size int, spend int"
    )
    assert set(
        collect_sorted_rows(df.select("size", fit_segments(df, df.columns).segment()))
    ) == set(zip(sizes, sizes))


def test_correction_has_high_recall_and_low_false_positive_rate(spark, medium):
    scores_df = invoices.score_ocr_correction(spark, medium).drop("page_id")
    word_count, error_count, corrected_count, false_positive_count = (
        scores_df.groupBy().sum().first()
    )
    assert corrected_count >= 0.7 * error_count > 0
    assert false_positive_count <= 0.001 * (word_count - error_count)


def test_correction_preserves_valid_tokens_that_resemble_ocr_errors(spark, tmp_path):
    pages = [
        "H1 Huile 5l bidon O2 2 1,500 3,000 7 %",
        "H2 Cuve 100l 9,000\nGaz O2 9,000",
        *["rue 51 lot 02 100"] * 30,
    ]
    pages.append("Z19 B2 CL0O1 Oslo l S.BOS")
    dumps = [
        {"source": f"{index:02d}", "content": f"===== Page 1 =====\n{text}"}
        for index, text in enumerate(pages)
    ]
    corrected_df = invoices.correct_ocr_text(
        spark, write_tables(tmp_path, ocr_dumps=dumps)
    )
    assert [
        text for _, text in collect_sorted_rows(corrected_df, "source", "text")
    ] == pages


def test_correction_fixes_ocr_errors_for_downstream_extraction(spark, tmp_path):
    # The invoices and their OCR errors are synthetic.
    rng = Random(0)
    template = "Fournisseur:\t{}\nN° VF 24/{}\nDate 1 novembre 2024\n\nZ19 Clavier  B8 2 {},500 1 000,000 19 %"
    clean_pages = [
        template.format(rng.choice(["Tamofa", "Famota", "Tofama"]), number, number)
        for number in range(100, 180)
    ]
    clean_pages = [f"{text}\nOrdinateur" for text in clean_pages[:-1]] + [
        f"{clean_pages[-1]}\nordinateur"
    ]
    errors = [
        ("Fournisseur", "Founnisscur"),
        ("novembre", "novernbre"),
        ("Date", "Dàte"),
        (",500", ",SO0"),
        ("19 %", "l9 %"),
    ]
    noisy_pages = [
        text.replace(*errors[index]) if index < len(errors) else text
        for index, text in enumerate(clean_pages)
    ]
    dumps = [
        {"source": f"{index:03d}", "content": f"===== Page 1 =====\n{text}"}
        for index, text in enumerate(noisy_pages)
    ]

    corrected_df = invoices.correct_ocr_text(
        spark, write_tables(tmp_path, ocr_dumps=dumps), str(tmp_path / "out")
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            corrected_df, "source", "text", "correction_count"
        )
    ] == [(text, int(index < len(errors))) for index, text in enumerate(clean_pages)]
    coverage_df = invoices.extraction_coverage(spark, str(tmp_path / "out")).dropna()
    assert collect_sorted_rows(
        coverage_df.agg(F.sum("with_date"), F.sum("repaired_lines"))
    ) == [(80, 80)]


def test_correction_covers_every_token_of_large_page(spark, tmp_path):
    # The OCR errors in these amounts are synthetic.
    noisy_text = " é |\n".join(f"{number},O00" for number in range(50_000))
    data_dir = write_tables(
        tmp_path,
        ocr_dumps=[
            {"source": "lot.txt", "content": f"===== Page 1 =====\n{noisy_text}"}
        ],
    )
    (page,) = invoices.correct_ocr_text(spark, data_dir).collect()
    assert (page.correction_count, page.text) == (50_000, noisy_text.replace("O", "0"))


def test_correction_improves_invoice_reconciliation_without_regressions(
    spark, medium, tmp_path
):
    invoices.correct_ocr_text(spark, medium, str(tmp_path))
    reconciled_before, reconciled_after = (
        set(
            collect_sorted_rows(
                invoices.reconcile_invoice_totals(spark, data_dir).filter(
                    "totals_agree AND items_agree"
                ),
                "source",
                "block_no",
            )
        )
        for data_dir in (medium, str(tmp_path))
    )
    assert reconciled_before < reconciled_after

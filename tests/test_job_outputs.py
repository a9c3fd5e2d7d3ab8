"""Tests for the side outputs that jobs write and for chaining jobs together."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from scanledger import cli
from scanledger.operators.resumes import PROFILE_HEADER
from scanledger.plans import (
    dashboard,
    end_to_end,
    invoices,
    quality,
    resumes,
    scans,
    students,
    tables,
)
from scanledger.sources.csv_files import read_csv
from scanledger.sources.outputs import open_output
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    read_rows,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def out(spark, tmp_path):
    return open_output(spark, str(tmp_path))


def collect_as_strings(df):
    return collect_sorted_rows(
        df.select(*(col(name).cast("string") for name in df.columns))
    )


def test_supplier_items_are_exported_without_position_columns(
    spark, odd, tmp_path, out
):
    items_df = invoices.mine_supplier_invoices(spark, odd, out)
    header = "num_facture;fournisseur;date;code_client;tel_fournisseur;adresse_F;fax_fournisseur;"
    assert (
        (tmp_path / "facture_csv/factures.csv")
        .read_text()
        .startswith(f"{header}ref;designation;qte;prix_unit;montant;tva\n")
    )
    assert collect_sorted_rows(
        read_csv(spark, out.path("facture_csv/factures.csv"), ";")
    ) == collect_as_strings(items_df.select(items_df.columns[5:]))


def test_client_items_and_summaries_are_exported_as_one_file_each(
    spark, odd, tmp_path, out
):
    exports = {
        ("client_invoices", ",", 12): invoices.mine_client_invoices(
            spark, odd, out, sep=","
        ),
        ("invoice_summary", ";", 11): invoices.summarize_invoices(spark, odd, out),
    }
    for (folder, sep, column_count), result_df in exports.items():
        (csv_path,) = (tmp_path / folder).glob("*.csv")
        assert collect_sorted_rows(
            read_csv(spark, str(csv_path), sep)
        ) == collect_as_strings(result_df.select(result_df.columns[-column_count:]))


@pytest.mark.parametrize(
    ("job", "path"),
    [
        (resumes.mine_resumes, "cv_extraits_1/cv_extraits.csv"),
        (resumes.publish_resume_profiles, "cv_extraits_1.csv"),
    ],
)
def test_resume_jobs_export_profiles_and_report_counts(
    spark, odd, tmp_path, out, job, path
):
    profiles = collect_sorted_rows(job(spark, odd, out, run_id="1"))
    exported_df = read_csv(spark, out.path(path))
    assert (tuple(exported_df.columns), collect_sorted_rows(exported_df)) == (
        PROFILE_HEADER,
        profiles,
    )
    failed_count = sum((row[-1] or "").startswith("Erreur: ") for row in profiles)
    assert json.loads((tmp_path / "reports/resumes.json").read_text()) == {
        "processed": len(profiles),
        "failed": failed_count,
    }


@pytest.mark.parametrize("job", [scans.ocr_scans_to_dump, scans.ocr_scans_to_csv])
def test_failed_documents_are_reported(spark, odd, out, job):
    job(spark, odd, out)
    failed_df = scans.recognize_pages(spark, odd).filter(
        "page_no = 0 AND doc_id LIKE 'facture/%'"
    )
    assert (
        collect_sorted_rows(read_csv(spark, out.path("failed_documents")))
        == collect_sorted_rows(failed_df, "doc_id", "error")
        != []
    )


def test_rejected_items_keep_their_raw_text(spark, odd, out):
    rejected_df = invoices.recover_line_items(spark, odd, out).filter(
        "status = 'rejected'"
    )
    line_counts = Counter(
        line
        for (line,) in collect_sorted_rows(out.tables.read("rejected_lines"), "line")
    )
    assert (
        line_counts.total() == rejected_df.count()
        and "GD-1 Guide ? 25,000 125,000 0%" in line_counts
    )


def test_student_cleaning_report_matches_dropped_and_kept_counts(
    spark, odd, out, capsys
):
    report_df = students.student_cleaning_report(spark, odd, out)
    assert collect_sorted_rows(
        out.tables.read("students_dropped").groupBy("file_name", "outcome").count()
    ) == collect_sorted_rows(report_df.filter("outcome != 'kept'"))
    kept_count = (
        report_df.filter("outcome = 'kept'").agg(F.sum("record_count")).first()[0]
    )
    assert students.clean_students(spark, odd, out).count() == kept_count
    assert out.tables.read("students_clean").columns[::4] == [
        "Student_ID",
        "Interested_Domain",
        "Java_Level",
    ]
    assert "SQL_Level: integer" in capsys.readouterr().out


def test_column_name_collisions_and_integrity_violations_are_reported(spark, odd, out):
    tables.infer_csv_columns(spark, odd, out)
    assert collect_sorted_rows(out.tables.read("colliding_column_names")) == [
        ("facture_csv", "a.csv", "a_b", 2)
    ]
    quality.purchase_integrity_audit(spark, odd, out)
    assert ("supplier_unused", "Sans facture", 1) in collect_sorted_rows(
        out.tables.read("integrity_breaks")
    )


@pytest.mark.parametrize(
    "job", [tables.merge_invoices, tables.merge_suppliers, tables.replace_invoice_lines]
)
def test_merge_is_idempotent(spark, odd, out, job):
    first_df = job(spark, odd, out)
    second_df = job(spark, odd, out)
    assert collect_sorted_rows(second_df.drop("action")) == collect_sorted_rows(
        first_df.drop("action")
    )
    if "action" in second_df.columns:
        assert set(collect_sorted_rows(first_df, "action")) == {
            ("inserted",),
            ("updated",),
            ("kept",),
        }
        assert set(collect_sorted_rows(second_df, "action")) == {("kept",)}
    if job is not tables.merge_suppliers:
        null_key_rows = [
            row for row in read_rows(odd, "facture_temp") if row["num_facture"] is None
        ]
        assert out.tables.read("unnumbered_staging").count() == len(null_key_rows) > 0


def test_staging_import_overwrites_or_appends_batches(spark, odd, out):
    counts = [
        tables.import_staging_csv(spark, odd, out, append).count()
        for append in (True, False, True)
    ]
    assert counts == [counts[0], counts[0], 2 * counts[0]]
    assert (
        out.tables.read("facture_temp").select("batch_id", "line_no").distinct().count()
        == counts[-1]
    )


def test_normalized_tables_preserve_all_items_and_have_unique_keys(spark, odd, out):
    end_to_end.dumps_to_supplier_spend(spark, odd, out)
    assert (
        out.tables.read("achat").count()
        == invoices.mine_multipage_invoices(spark, odd).count()
    )
    for table_name, key_column in {
        "achat": "id",
        "facture": "num_facture",
        "fournisseur": "fournisseur",
    }.items():
        keys = collect_sorted_rows(out.tables.read(table_name), key_column)
        assert len(set(keys) - {(None,)}) == len(keys) > 0


def test_purchase_ids_are_stable_when_dumps_are_added(spark, odd, tmp_path):
    def build_purchase_ids(dumps: list[dict]) -> set[tuple]:
        data_dir = write_tables(tmp_path / str(len(dumps)), ocr_dumps=dumps)
        end_to_end.dumps_to_supplier_spend(spark, data_dir, data_dir)
        return set(
            collect_sorted_rows(
                open_output(spark, data_dir).tables.read("achat"),
                "source",
                "block_no",
                "line_no",
                "id",
            )
        )

    dumps = read_rows(odd, "ocr_dumps")
    assert set() < build_purchase_ids(dumps[1::2]) < build_purchase_ids(dumps)


def test_jobs_chain_from_scan_folder_to_dashboard(spark, small, tmp_path):
    for scan in read_rows(small, "scan_files"):
        path = tmp_path / "scan_files" / scan["object_key"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(scan["content"])
    work_dir = str(tmp_path)
    export_dir = str(tmp_path / "exported")
    inventories = (
        scans.scan_folder_inventory(spark, data_dir).drop("last_modified").collect()
        for data_dir in (work_dir, small)
    )
    assert_same_rows(*inventories)

    assert_matches_reference_sql(
        "ocr_scans_to_dump", scans.ocr_scans_to_dump(spark, work_dir, work_dir), small
    )
    steps = (invoices.mine_supplier_invoices, tables.import_staging_csv)
    for job in (
        *steps,
        tables.build_suppliers,
        tables.build_invoices,
        tables.build_purchases,
    ):
        job(spark, work_dir, work_dir)
    tables.export_purchase_tables(spark, work_dir, export_dir)

    end_to_end_df = end_to_end.dumps_to_supplier_spend(spark, work_dir)
    assert (
        collect_sorted_rows(dashboard.spend_by_supplier(spark, export_dir))
        == collect_sorted_rows(end_to_end_df, "fournisseur", "montant", "rank")
        != []
    )


def test_error_names_missing_table_or_column(spark, tmp_path):
    with pytest.raises(LookupError, match="achat"):
        dashboard.typed_purchases(spark, str(tmp_path))
    (tmp_path / "achat.csv").write_text(
        "id,num_facture,ref,designation,qte,montant,tva\n"
    )
    with pytest.raises(ValueError, match=r"Missing columns \['prix_unit'\]"):
        dashboard.typed_purchases(spark, str(tmp_path))


def test_cli_passes_options_and_writes_result(spark, small, out, capsys):
    cli.main(
        [
            "top_products_by_spend",
            "count=2",
            "--data",
            small,
            "--output",
            out.folder,
            "--csv",
            out.path("top"),
        ]
    )
    assert (
        out.tables.read("top_products_by_spend").count()
        == read_csv(spark, out.path("top")).count()
        == 2
    )
    assert "designation" in capsys.readouterr().out


def test_cli_loads_recognizer_and_writes_part_files(spark, small, tmp_path):
    recognizer_option = "recognizer=scanledger.operators.ocr:read_text_pages"
    cli.main(
        [
            "mine_resumes",
            recognizer_option,
            "run_id=x",
            "--data",
            small,
            "--output",
            str(tmp_path),
            "--csv-parts",
        ]
    )
    assert list(tmp_path.glob("cv_extraits_x/part-*.csv"))


def test_cli_rejects_unknown_options(small, capsys):
    with pytest.raises(SystemExit):
        cli.main(["price_outliers", "--data", small, "limit=2"])
    assert "has no option limit; it takes: factor" in capsys.readouterr().err

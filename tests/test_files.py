"""Test round trips through CSV, text dumps and scan directories, and the state of the output after a failed write."""

import csv
import gzip
import hashlib
import io
import os
import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col, spark_partition_id

from scanledger.operators import csv_lines
from scanledger.operators.pages import split_pages
from scanledger.plans import scans
from scanledger.schemas import build_string_schema
from scanledger.sources import assembly, csv_files, documents, text_files
from scanledger.sources.filesystem import Files
from scanledger.sources.s3 import S3
from scanledger.sources.transfers import export_tables
from tests.support import (
    NOON,
    make_failing_df,
    sort_rows,
    read_rows,
    collect_sorted_rows,
    table,
)

EDGE_CASE_TEXT = st.text("a0 ,;\"'\\#\t\n\r\x00\ufeffé😀", min_size=1, max_size=8)


def read_csv_rows(path: Path, sep: str = ",") -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file, delimiter=sep))


def list_visible_files(directory: Path) -> list[str]:
    return sorted(
        entry.name for entry in directory.iterdir() if not entry.name.startswith(".")
    )


@settings(max_examples=8)
@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT | st.none(), EDGE_CASE_TEXT | st.none()), min_size=80
    ),
    st.sampled_from(",;"),
)
def test_csv_round_trip_preserves_special_characters(
    spark, tmp_path_factory, rows, sep
):
    output_dir = str(tmp_path_factory.mktemp("csv"))
    csv_files.write_csv(
        spark.createDataFrame(rows, "a string, b string"), output_dir, sep
    )
    assert collect_sorted_rows(csv_files.read_csv(spark, output_dir, sep)) == sort_rows(
        rows
    )


@settings(max_examples=4)
@given(
    st.lists(
        st.lists(
            st.tuples(st.text('a ;"\\\t\r', max_size=5), st.booleans()),
            min_size=2,
            max_size=5,
        ),
        min_size=80,
    )
)
def test_correctly_quoted_lines_parse_to_original_fields(spark, records):
    def format_field(text: str, quoted: bool) -> str:
        return (
            '"' + text.replace('"', '""') + '"'
            if quoted or set(text) & set(';"')
            else text
        )

    lines = [";".join(format_field(*field) for field in record) for record in records]
    df = table(
        spark,
        "facture_csv",
        [{"file_name": "f", "line": line} for line in ["a;b;c", *lines]],
    )
    expected = [(*(text or None for text, _ in record), None)[:3] for record in records]
    assert collect_sorted_rows(
        csv_lines.csv_records(df, "abc", ";"), *"abc"
    ) == sort_rows(expected)
    non_null_counts = [
        (name, sum(value is not None for value in values))
        for name, values in zip("abc", zip(*expected))
    ]
    assert (
        collect_sorted_rows(
            csv_lines.infer_columns(df, ";"), "column_name", "filled_count"
        )
        == non_null_counts
    )


def test_schema_inference_is_opt_in(spark, tmp_path):
    path = tmp_path / "codes.csv"
    path.write_bytes(b'code,name\r\n007,"a ""b"""\r\n')
    assert collect_sorted_rows(csv_files.read_csv(spark, str(path))) == [
        ("007", 'a "b"')
    ]
    assert collect_sorted_rows(csv_files.read_csv_inferred(spark, str(path))) == [
        (7, 'a "b"')
    ]
    with pytest.raises(Exception, match="codes.csv"):
        csv_files.read_csv(
            spark, str(path), schema=build_string_schema("name", "code")
        ).collect()


@pytest.mark.parametrize("count", [0, 3, 100])
def test_publish_csv_writes_one_header_and_overwrites_existing_file(
    spark, tmp_path, count
):
    path = tmp_path / "reçus 1.csv"
    csv_files.publish_csv(spark.range(500), str(path))
    csv_files.publish_csv(
        spark.range(count, numPartitions=8).select(col("id").alias("N°;"), "id"),
        str(path),
        ";",
    )
    assert read_csv_rows(path, ";") == [
        ["N°;", "id"],
        *([str(i)] * 2 for i in range(count)),
    ]
    assert csv_files.read_csv(spark, str(path), ";").count() == count
    assert list_visible_files(tmp_path) == [path.name]


def test_write_single_csv_overwrites_directory_contents(spark, tmp_path):
    output_dir = tmp_path / "export"
    csv_files.write_csv(spark.range(500), str(output_dir))
    csv_files.write_single_csv(spark.range(20, numPartitions=8), str(output_dir))
    (output_file,) = output_dir.glob("*.csv")
    assert len(read_csv_rows(output_file)) == 21
    assert csv_files.read_csv(spark, str(output_dir)).count() == 20


@pytest.mark.parametrize("write", [csv_files.publish_csv, csv_files.write_single_csv])
def test_failed_write_preserves_existing_output_and_removes_temp_files(
    spark, tmp_path, write
):
    target = str(tmp_path / "target")
    write(spark.range(2), target)
    with pytest.raises(Exception, match="stopped"):
        write(make_failing_df(spark.range(100)), target)
    assert collect_sorted_rows(csv_files.read_csv(spark, target)) == [("0",), ("1",)]
    assert list_visible_files(tmp_path) == ["target"]


@pytest.mark.parametrize("write", [csv_files.publish_csv, csv_files.write_single_csv])
@pytest.mark.parametrize(
    "step", [(Files, "write_text"), (assembly, "_copy_blocks"), (Files, "replace")]
)
def test_export_is_atomic_on_failure_before_or_after_any_step(
    spark, tmp_path, monkeypatch, write, step
):
    target = str(tmp_path / "target")
    original_step = getattr(*step)
    write(spark.range(2), target)
    for fail_after_step in (False, True):

        def inject_failure(*args, fail_after_step=fail_after_step):
            if fail_after_step:
                original_step(*args)
            raise ConnectionError("stopped")

        monkeypatch.setattr(*step, inject_failure)
        with pytest.raises(ConnectionError):
            write(spark.range(50), target)
        (output_file,) = (path for path in tmp_path.rglob("[!.]*") if path.is_file())
        assert len(read_csv_rows(output_file)) == (
            51 if fail_after_step and step[1] == "replace" else 3
        )


def test_parallel_file_assembly_recovers_from_worker_crash(
    spark, tmp_path, monkeypatch
):
    def copy_then_crash(*args, original_copy=assembly._copy_range):
        original_copy(*args)
        task_context = TaskContext.get()
        (tmp_path / f"task-{task_context.partitionId()}").touch()
        if (task_context.partitionId(), task_context.attemptNumber()) == (1, 0):
            os._exit(1)

    monkeypatch.setattr(assembly, "BLOCK_BYTES", 700)
    monkeypatch.setattr(assembly, "_copy_range", copy_then_crash)
    csv_files.publish_csv(spark.range(1000, numPartitions=4), str(tmp_path / "ids.csv"))
    assert (tmp_path / "ids.csv").read_text().split() == ["id", *map(str, range(1000))]
    assert len(list(tmp_path.glob("task-*"))) == 6


def test_s3_multipart_upload_uses_fixed_size_parts_and_aborts_on_failure(
    spark, tmp_path, monkeypatch
):
    # The mock client returns each local file's contents as its ETag.
    client = Mock(**{"create_multipart_upload.return_value": {"UploadId": "1"}})
    client.upload_part_copy = lambda **kwargs: {
        "CopyPartResult": {"ETag": Path("/", kwargs["CopySource"]["Key"]).read_text()}
    }
    monkeypatch.setattr(S3, "_client", lambda self: client)
    monkeypatch.setattr(assembly, "BLOCK_BYTES", 4)
    part_sizes = {
        str(tmp_path / text): (tmp_path / text).write_text(text)
        for text in ("a", "bcdefgh", "ij")
    }
    assembly.join_in_s3(spark, part_sizes, str(tmp_path / "whole"))
    uploaded_parts = client.complete_multipart_upload.call_args.kwargs[
        "MultipartUpload"
    ]["Parts"]
    assert [tuple(part.values()) for part in uploaded_parts] == [
        (1, "abcd"),
        (2, "efgh"),
        (3, "ij"),
    ]

    client.complete_multipart_upload.side_effect = ConnectionError
    with pytest.raises(ConnectionError):
        assembly.join_in_s3(spark, part_sizes, str(tmp_path / "whole"))
    client.abort_multipart_upload.assert_called_once()


def test_s3_listing_paginates_under_prefix(monkeypatch):
    # The mock client returns synthetic listing responses.
    client = Mock()
    metadata = {"LastModified": NOON, "Size": 3}
    client.get_paginator().paginate.return_value = [
        {
            "Contents": [
                {"Key": "scans/f/", **metadata},
                {"Key": "scans/f.pdf", **metadata},
            ]
        },
        {"CommonPrefixes": [{"Prefix": "scans/facture/"}]},
    ]
    monkeypatch.setattr(S3, "_client", lambda self: client)
    entries = [
        (entry["path"], entry["is_folder"])
        for entry in S3(None, None, None).entries("bucket/scans", "f")
    ]
    assert entries == [("bucket/scans/f.pdf", False), ("bucket/scans/facture", True)]
    client.get_paginator().paginate.assert_called_once_with(
        Bucket="bucket", Prefix="scans/f", Delimiter="/"
    )


@pytest.mark.parametrize(("value", "is_split"), [('a ""b"", c', True), ("a\nb", False)])
def test_large_csv_is_split_unless_multiline(
    spark, tmp_path, monkeypatch, configure, value, is_split
):
    monkeypatch.setattr(csv_files, "SPLIT_BYTES", 1000)
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    (tmp_path / "big.csv").write_text(
        "id,text\n" + "".join(f'{i},"{value}"\n' for i in range(500))
    )
    df = csv_files.read_csv(spark, str(tmp_path))
    assert collect_sorted_rows(df) == sorted(
        (str(i), value.replace('""', '"')) for i in range(500)
    )
    assert (df.select(spark_partition_id()).distinct().count() > 1) == is_split


def test_large_export_is_read_back_in_one_parallel_scan(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(csv_files, "SPLIT_BYTES", 1000)
    monkeypatch.setattr(csv_files, "PART_ROWS", 50)
    monkeypatch.setattr(
        type(spark.read),
        "text",
        Mock(side_effect=AssertionError("a pass over the lines")),
    )
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    edge_case_rows = [
        (7, ' "é", 007 '),
        (7, "a\nb"),
        (7, "a\nb"),
        (8, "a\rb"),
        (9, ""),
        (None, None),
    ]
    rows = [(i, "plain") for i in range(500)] + edge_case_rows
    source_df = spark.createDataFrame(rows, "id int, text string").coalesce(1)
    exported_dfs = export_tables(
        spark, {"notes": source_df, "none": source_df.limit(0)}, str(tmp_path)
    )
    assert collect_sorted_rows(exported_dfs["notes"]) == sort_rows(
        (None if key is None else str(key), text or None) for key, text in rows
    )
    assert (
        exported_dfs["notes"].rdd.getNumPartitions() > 1
        and exported_dfs["none"].isEmpty()
    )


@pytest.mark.parametrize(("value", "is_split"), [('a "b", c', True), ("a\nb", False)])
def test_export_with_long_rows_is_split_unless_multiline(
    spark, tmp_path, monkeypatch, configure, value, is_split
):
    monkeypatch.setattr(csv_files, "SPLIT_BYTES", 1000)
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    rows = [(str(i), value * 50) for i in range(30)]
    result_df = csv_files.write_and_read_csv(
        spark.createDataFrame(rows, ["id", "text"]).coalesce(1), str(tmp_path)
    )
    assert (
        collect_sorted_rows(result_df) == sorted(rows)
        and (result_df.rdd.getNumPartitions() > 1) == is_split
    )


def test_publish_csv_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(IsADirectoryError):
        csv_files.publish_csv(spark.range(1), str(tmp_path))
    assert list_visible_files(tmp_path) == ["notes.txt"]


def test_parts_are_merged_with_native_concat_when_supported(spark, tmp_path, configure):
    configure(
        {
            "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "fs.file.impl.disable.cache": "true",
        }
    )
    assert Files(spark).joins_in_place(str(tmp_path))
    part_sizes = {
        str(tmp_path / text): (tmp_path / text).write_text(text) for text in ("bc", "a")
    }
    assembly.relink(Files(spark), part_sizes, str(tmp_path / "ids.csv"))
    assert (tmp_path / "ids.csv").read_text() == "bca"


def test_snapshots_are_timestamped_and_never_overwritten(spark, tmp_path):
    snapshot_path = csv_files.write_snapshot(spark.range(1), str(tmp_path), "cv")
    csv_files.write_snapshot(
        spark.range(2), str(tmp_path), "cv", "again", single_file=False
    )
    assert re.search(r"/cv_\d{8}_\d{6}$", snapshot_path)
    assert read_csv_rows(Path(snapshot_path, "cv.csv")) == [["id"], ["0"]]
    with pytest.raises(FileExistsError):
        csv_files.write_snapshot(spark.range(3), str(tmp_path), "cv", "again")


def test_text_dump_writes_each_page_after_its_marker(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [("é.pdf", 10, "b\n"), ("é.pdf", 2, ""), ("é.pdf", 1, " a")],
        "doc_id string, page_no int, text string",
    )
    text_files.write_text_dump(pages_df, str(tmp_path))
    dump_text = "".join(part.read_text("utf-8") for part in tmp_path.glob("part-*"))
    blocks = [
        f"\n\n===== é.pdf - Page {page_no} =====\n{text}"
        for page_no, text in ((1, " a"), (2, ""), (10, "b\n"))
    ]
    assert dump_text == "".join(blocks) + "\n"


@pytest.mark.parametrize("whole_bytes", [0, 1500, 10**9])
def test_read_text_dump_returns_same_pages_regardless_of_splits(
    spark, odd, tmp_path, monkeypatch, like_a_cluster, whole_bytes
):
    monkeypatch.setattr(text_files, "SPLIT_BYTES", 700)
    dumps = []
    for i, dump in enumerate(read_rows(odd, "ocr_dumps")[:16]):
        path = tmp_path / f"lot é+{i}.txt"
        path.write_bytes(dump["content"].encode())
        dumps.append({**dump, "source": f"file:{path}"})
    expected_df = split_pages(table(spark, "ocr_dumps", dumps)).drop("written_at")
    assert collect_sorted_rows(
        text_files.read_text_dump(spark, str(tmp_path), whole_bytes),
        *expected_df.columns,
    ) == collect_sorted_rows(expected_df)


def test_line_numbers_are_preserved_across_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "SPLIT_BYTES", 300)
    for name in ("a.csv", "_b.csv"):
        (tmp_path / name).write_bytes(
            "".join(f"\r{i}\r\n" for i in range(1, 401)).encode()
        )
    lines_df = text_files.read_lines(spark, str(tmp_path))
    assert collect_sorted_rows(lines_df, "line_no", "line") == sorted(
        [(i, f"\r{i}") for i in range(1, 401)] * 2
    )


@settings(max_examples=300)
@given(
    st.text("a=\n", max_size=40),
    st.sampled_from([b"\n", b"\n=="]),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_every_record_belongs_to_exactly_one_split(
    text, separator, split_bytes, read_bytes
):
    data, records = text.encode(), []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(text_files, "_READ_BYTES", read_bytes)
        for start in range(0, len(data), split_bytes):
            records += sum(
                text_files._read_split_records(
                    io.BytesIO(data[start:]), separator, start == 0, split_bytes
                ),
                [],
            )
    assert records == (data.removesuffix(separator).split(separator) if data else [])


def test_recursive_listing_includes_hidden_and_empty_scans(spark, tmp_path):
    objects = {
        "facture/_a é.pdf": b"a",
        "facture/2024/_old/b.PDF": b"",
        "facture/c.pdf.gz": b"c",
        "cv/d.pdf": b"d",
        ".e": b"e",
    }
    for key, content in objects.items():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_bytes(content)
    listing_df = documents.list_objects(spark, str(tmp_path))
    assert dict(collect_sorted_rows(listing_df, "object_key", "size")) == {
        key: len(content) for key, content in objects.items()
    }
    invoices_df = documents.read_documents(spark, f"file://{tmp_path}/", "facture/")
    assert collect_sorted_rows(invoices_df, "object_key", "content") == [
        ("facture/2024/_old/b.PDF", b""),
        ("facture/_a é.pdf", b"a"),
    ]


def test_text_readers_skip_only_writer_metadata_and_temp_files(spark, tmp_path):
    dump = b"===== Page 1 =====\ntext"
    data_files = ["_b.txt", "_old/.c", "a.txt", "z.txt.gz"]
    for name in (
        *data_files,
        "_SUCCESS",
        ".a.txt.crc",
        "_temporary/0/part-0",
        f"_unfinished-{'0' * 32}/header",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(
            gzip.compress(dump) if name.endswith(".gz") else dump
        )
    expected = [(f"file:{tmp_path}/{name}", "text") for name in data_files]
    assert (
        collect_sorted_rows(
            text_files.read_text_dump(spark, str(tmp_path)), "source", "text"
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            text_files.read_lines(spark, str(tmp_path)).filter("line_no = 2"),
            "file_name",
            "line",
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            text_files.read_text_dump(spark, str(tmp_path / "_b.txt")), "source", "text"
        )
        == expected[:1]
    )


def test_load_scans_by_prefix_does_not_list_other_directories(spark, tmp_path):
    expected_files = {
        "facture/_a é.pdf": b"a",
        "facture/2024/b.Pdf": b"",
        "facture/copy.pdf": b"a",
    }
    for key, content in {
        **expected_files,
        "facture/c.txt": b"c",
        "Facture/d.pdf": b"d",
        "factures/e.pdf": b"e",
    }.items():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_bytes(content)
    # These synthetic file names are invalid UTF-8, so listing either directory would fail the job.
    for directory in (tmp_path, tmp_path / "factures"):
        (directory / os.fsdecode(b"\xff.pdf")).touch()
    expected = [
        (key, len(content), hashlib.sha256(content).hexdigest())
        for key, content in sorted(expected_files.items())
    ]
    assert (
        collect_sorted_rows(scans.load_scans_by_prefix(spark, str(tmp_path)))
        == expected
    )
    assert (
        collect_sorted_rows(
            scans.load_scans_by_prefix(spark, str(tmp_path), "facture/20")
        )
        == expected[:1]
    )

"""Check that streaming results are independent of arrival order, batching and restarts."""

import itertools
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scanledger.sources.stores import ParquetStore
from scanledger.streaming import jobs
from scanledger.streaming.runner import Pace
from scanledger.streaming.sinks import (
    InvoiceDeliveries,
    LineMatching,
    MonthlySpend,
    ResumeAssembly,
)
from tests.support import (
    NOON,
    arrow_table,
    assert_matches_reference_sql,
    read_rows,
    collect_sorted_rows,
    table,
)

# Each job's inputs, and the number of tables that it writes per batch.
STREAMS = {
    "stream_mine_dumps": (["ocr_dumps"], 1),
    "stream_ocr_daily_counts": (["scan_files"], 1),
    "stream_assemble_resumes": (["cv_pages"], 2),
    "stream_upsert_invoices": (["facture_temp"], 2),
    "stream_monthly_spend": (["achat"], 1),
    "stream_match_lines_to_invoices": (["achat", "facture"], 4),
}


def add_input_files(
    source_dir: str, target_dir: Path, table_name: str, chunk_ids: list[int]
) -> None:
    """Randomly split a table's rows into three chunks and write the selected chunks as new files."""
    rows = read_rows(source_dir, table_name)
    Random(1).shuffle(rows)
    table_dir = target_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    for chunk_id in chunk_ids:
        pq.write_table(
            arrow_table(table_name, rows[chunk_id::3]), table_dir / "_incoming"
        )
        (table_dir / "_incoming").rename(table_dir / f"{chunk_id}.parquet")


def fail_after_writes(monkeypatch: pytest.MonkeyPatch, write_count: int) -> None:
    write_counter = itertools.count(1)
    for method_name in ("append", "replace"):

        def write_then_fail(
            *args, original_write=getattr(ParquetStore, method_name), **kwargs
        ):
            original_write(*args, **kwargs)
            if next(write_counter) == write_count:
                raise ConnectionError("stopped")

        monkeypatch.setattr(ParquetStore, method_name, write_then_fail)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_late_rows_and_recovers_from_failure_after_any_write(
    spark, odd, tmp_path, name
):
    (input_tables, writes_per_batch), data_dir = STREAMS[name], tmp_path / "data"

    def run_job():
        return getattr(jobs, name)(
            spark, str(data_dir), str(tmp_path / "out"), Pace(files_per_batch=1)
        )

    if "facture" not in input_tables:
        add_input_files(odd, data_dir, "facture", [0, 1, 2])
    for table_name in input_tables:
        add_input_files(odd, data_dir, table_name, [0])
    run_job()
    for table_name in input_tables:
        add_input_files(odd, data_dir, table_name, [1, 2])
    for write_count in range(1, writes_per_batch + 1):
        with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            fail_after_writes(monkeypatch, write_count)
            run_job()
    assert assert_matches_reference_sql(name, run_job(), odd) > 0


@pytest.mark.parametrize("name", STREAMS)
def test_stream_without_input_files_returns_empty_table(spark, odd, tmp_path, name):
    input_tables, _ = STREAMS[name]
    for table_name in {"facture", *input_tables}:
        add_input_files(
            odd, tmp_path, table_name, [] if table_name in input_tables else [0]
        )
    assert getattr(jobs, name)(spark, str(tmp_path)).isEmpty()


def test_running_stream_picks_up_new_files(spark, odd, tmp_path):
    with ThreadPoolExecutor(1) as pool:
        add_input_files(odd, tmp_path, "cv_pages", [0])
        future = pool.submit(
            jobs.stream_assemble_resumes,
            spark,
            str(tmp_path),
            None,
            Pace(interval="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_input_files(odd, tmp_path, "cv_pages", [1, 2])
            # The first call may return based on a file listing that started before the new files were added.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
        assert_matches_reference_sql("stream_assemble_resumes", future.result(), odd)


def test_pages_are_buffered_only_for_incomplete_resumes(spark, tmp_path):
    sink = ResumeAssembly(ParquetStore(spark, str(tmp_path)))
    for epoch_id, (page_no, buffered_count, expected_rows) in enumerate(
        [(2, 1, []), (2, 1, []), (1, 0, [("1 2",)]), (1, 0, [("1 2",)])]
    ):
        sink.apply(
            table(
                spark,
                "cv_pages",
                [
                    {
                        "fichier": "a",
                        "page_no": page_no,
                        "page_count": 2,
                        "text": str(page_no),
                    }
                ],
            ),
            epoch_id,
        )
        assert (
            sink.waiting.read().count(),
            collect_sorted_rows(sink.result(), "text"),
        ) == (buffered_count, expected_rows)


def test_compaction_drops_superseded_invoice_versions(spark, tmp_path):
    sink = InvoiceDeliveries(ParquetStore(spark, str(tmp_path), merge_every=3))
    for epoch_id, (batch_id, expected_count) in enumerate([(5, 1), (7, 2), (6, 1)]):
        sink.apply(
            table(spark, "facture_temp", [{"batch_id": batch_id, "num_facture": "A"}]),
            epoch_id,
        )
        assert sink.changes.read().count() == expected_count
    assert collect_sorted_rows(sink.result(), "batch_id") == [(7,)]


def arrival(number: int) -> dict:
    """Build an input row valid for every sink, with a distinct quarter, batch, invoice and resume per number."""
    loaded_at = NOON - timedelta(days=91 * number - 14)
    resume_fields = {"fichier": str(number), "page_no": 1, "page_count": 1 + number % 2}
    invoice_fields = {
        "num_facture": str(number),
        "loaded_at": loaded_at,
        "date": f"{loaded_at:%F}",
    }
    return {"id": number, "batch_id": number, **invoice_fields, **resume_fields}


@pytest.mark.parametrize(
    "sink", [MonthlySpend, ResumeAssembly, InvoiceDeliveries, LineMatching]
)
def test_files_read_for_small_batch_with_late_row_do_not_grow_with_history(
    spark, tmp_path, sink
):
    def make_batch(row_ids):
        table_name = {
            ResumeAssembly: "cv_pages",
            InvoiceDeliveries: "facture_temp",
        }.get(sink, "achat")
        batch_df = table(spark, table_name, map(arrival, row_ids))
        line_matching_exprs = ("id", "num_facture", "loaded_at", "ref AS fournisseur")
        return (
            batch_df.selectExpr(*line_matching_exprs)
            if sink is LineMatching
            else batch_df
        )

    def count_files_read(history_ids: list[int]) -> int:
        store = ParquetStore(spark, str(tmp_path / str(len(history_ids))))
        files_read = set()
        sink_instance = (
            sink(store, table(spark, "facture", map(arrival, range(9))))
            if sink is MonthlySpend
            else sink(store)
        )
        sink_instance.apply(make_batch(history_ids), 0)

        def read_and_track_files(*args, original_read=store.read):
            files_read.update((df := original_read(*args)).inputFiles())
            return df

        store.read = read_and_track_files
        sink_instance.apply(make_batch([0, 8]), 1)
        return len(files_read)

    assert count_files_read(list(range(1, 9))) == count_files_read([8]) > 0


def test_streams_ingest_raw_files_including_empty_and_underscore_prefixed(
    spark, tmp_path
):
    data_dir = str(tmp_path)
    dump_template = "===== Page 1 =====\nK {} 1 2,0 2,0 7 %"
    for new_files in (
        {
            "ocr_dumps/a.txt": dump_template.format("Clavier"),
            "scan_files/cv/b c.pdf": "1\f2",
        },
        {
            "ocr_dumps/_b.txt": dump_template.format("Souris"),
            "scan_files/cv/_d.pdf": "3",
            "scan_files/cv/empty.pdf": "",
        },
    ):
        for path, content in new_files.items():
            (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / path).write_text(content)
            os.utime(tmp_path / path, (0, 0))
        items_df = jobs.stream_mine_dumps(spark, data_dir, data_dir)
        counts_df = jobs.stream_ocr_daily_counts(spark, data_dir, data_dir)
    assert collect_sorted_rows(items_df, "designation") == [("Clavier",), ("Souris",)]
    assert collect_sorted_rows(counts_df.drop("day")) == [("cv", 3, 1, 3)]


def test_running_stream_polls_for_new_raw_files(spark, tmp_path):
    def wait_for_documents(expected_count: int) -> None:
        while not future.done() and not (
            store.exists("ocr_daily_counts")
            and store.read("ocr_daily_counts")
            .groupBy()
            .sum("document_count")
            .first()[0]
            == expected_count
        ):
            time.sleep(0.2)

    (tmp_path / "scan_files").mkdir()
    store = ParquetStore(spark, str(tmp_path / "tables"))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_ocr_daily_counts,
            spark,
            str(tmp_path),
            str(tmp_path),
            Pace(interval="1 second"),
        )
        try:
            for number in (1, 2):
                (tmp_path / f"scan_files/{number}.pdf").touch()
                wait_for_documents(number)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert future.result().groupBy().sum("failed_count").first()[0] == 2

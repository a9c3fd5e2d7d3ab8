"""Test on a synthetic corpus that each pipeline stage removes exactly the expected content."""

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, length, sort_array, struct

import corpus_pipeline
from scanledger.sources.stores import ParquetStore
from tests.llm.support import (
    BYTE_VOCABULARY,
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    replace_words,
    reference_token_ids,
    generate_text,
)
from tests.support import sort_rows, collect_sorted_rows

ITEM = generate_text("item", 20)
LONG = generate_text("original", 3000)
CLEAN_DOCUMENTS = [(0, LONG), *((i, generate_text(i, 80)) for i in range(1, 60))]
REJECTED_BY_STAGE = {
    "quality_rules": [
        (100, "too short"),
        (101, generate_text(101, 60).replace(" ", " | ")),
        (102, generate_text(102, 60, "#$")),
    ],
    "simhash_near_dedup": [(110, CLEAN_DOCUMENTS[1][1]), (111, replace_words(LONG, 9))],
    "substring_dedup": [(120, f"{CLEAN_DOCUMENTS[2][1]}\n{CLEAN_DOCUMENTS[3][1]}")],
    "benchmark_decontamination": [(130, f"{generate_text(130, 40)} {ITEM}")],
}
QUOTING_DOCUMENT = (121, f"{generate_text(121, 90)} {CLEAN_DOCUMENTS[4][1]} and so on")


def write_corpus(spark, data_dir, rows) -> str:
    tables = {
        "documents": documents(
            spark, rows, "kept", "n_words", "removed_spans"
        ).withColumn("n_chars", length("text")),
        "labels": spark.createDataFrame(
            [(101, 0), *((i, 1) for i in range(40))], "doc_id long, quality int"
        ),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run the pipeline once and return the input directory and the store of stage outputs."""
    rejected_rows = [row for rows in REJECTED_BY_STAGE.values() for row in rows]
    data_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*CLEAN_DOCUMENTS, *rejected_rows, QUOTING_DOCUMENT, *EDGE_CASE_DOCUMENTS],
    )
    corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    return data_dir, ParquetStore(spark, f"{data_dir}/out")


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, finished):
    data_dir, store = finished
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for stage, rejected_rows in REJECTED_BY_STAGE.items():
        output_df = store.read(stage)
        too_short_ids = (
            {901, 902, 903, 904, 905, 907} if stage == "quality_rules" else set()
        )
        dropped_ids = {
            doc_id
            for (doc_id,) in set(collect_sorted_rows(input_df, "doc_id"))
            - set(collect_sorted_rows(output_df, "doc_id"))
        }
        assert (output_df.dtypes, dropped_ids) == (
            input_df.dtypes,
            {doc_id for doc_id, _ in rejected_rows} | too_short_ids,
        ), stage
        input_df = output_df
    rows = input_df.collect()
    assert {*CLEAN_DOCUMENTS, (121, f"{generate_text(121, 90)} and so on")} <= {
        row[:2] for row in rows
    }
    assert len(set(rows)) == len(rows) and all(
        row.n_chars == len(row.text) for row in rows
    )
    assert {(row.kept, row.n_words, row.removed_spans) for row in rows} == {
        ("extra",) * 3
    }
    assert_extra_columns_preserved(rows)


def test_packed_tokens_match_retained_documents(finished):
    _, store = finished
    retained_df = store.read("benchmark_decontamination").filter(
        "doc_id IS DISTINCT FROM 909"
    )
    chunks_df = store.read("best_fit_packing").filter("doc_id IS DISTINCT FROM 909")
    tokens_df = chunks_df.groupBy("doc_id").agg(
        sort_array(collect_list(struct("piece", "ids")))["ids"]
    )
    assert sort_rows(
        (doc_id, np.frombuffer(b"".join(ids), "<u4").tolist())
        for doc_id, ids in tokens_df.collect()
    ) == [
        (doc_id, reference_token_ids(BYTE_VOCABULARY, text, 2))
        for doc_id, text in collect_sorted_rows(retained_df, "doc_id", "text")
    ]


def test_rerun_skips_completed_stages(spark, finished, monkeypatch):
    data_dir, store = finished
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert (
        corpus_pipeline.run(spark, data_dir, store.root).count()
        == store.read("best_fit_packing").count()
        > 0
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []

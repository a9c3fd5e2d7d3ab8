"""Build packed training sequences from raw documents: ``spark-submit corpus_pipeline.py DATA OUTPUT``.

Each stage processes the full output of the previous stage, and its result is checkpointed to Parquet and
read back. Rerunning with the same output directory resumes an interrupted run after its last completed stage.

The first stage drops null, empty and very short texts, and the second removes duplicate rows.
Extra columns pass through unchanged until packing, regardless of their names. Empty input yields no sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from scanledger.llm.decontamination import drop_contaminated
from scanledger.llm.jobs import training_pieces
from scanledger.llm.quality import drop_low_quality
from scanledger.llm.simhash import drop_near_duplicates
from scanledger.llm.substring_dedup import remove_repeated_text
from scanledger.session import build_session
from scanledger.sources.inputs import read_table
from scanledger.sources.stores import ParquetStore
from scanledger.workspace import new_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the rule-based filters or the isolation forest."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicate SimHash fingerprints."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings seen in earlier documents, update ``n_chars``, and drop documents that become empty."""
    deduped_df = remove_repeated_text(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))
    )
    is_modified = col("n_removed_words") > 0
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(is_modified, length).otherwise(columns["n_chars"])
    return (
        deduped_df.filter(~is_modified | (col("text") != ""))
        .select(*columns.values())
        .toDF(*columns)
    )


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk's token IDs and position in a 1,024-token sequence."""
    return training_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, writing one table per stage to ``output`` (default: a new directory)."""
    store = ParquetStore(spark, output or new_folder(spark, "pipeline"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not store.exists(name):
            store.replace(name, stage(spark, docs, sf_dir))
        docs = store.read(name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for the stages' tables")
    given = parser.parse_args()
    run(build_session("corpus pipeline"), given.data, given.output)

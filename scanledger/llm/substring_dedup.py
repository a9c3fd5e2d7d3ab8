"""Deduplicate substrings across documents, retaining them only in the document with the smallest id.

Two kinds of text are removed: near-duplicate paragraphs (lines), detected with MinHash and exact Jaccard
similarity, and any remaining verbatim duplicates, detected by exact sliding-window matching. Both require
at least ``min_words`` words, so greetings and short boilerplate are preserved. Words are split on ASCII
whitespace and compared with A-Z lowercased. Text repeated only within a single document is not removed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnotnull,
    sort_array,
    struct,
    when,
)

from scanledger.llm.frames import (
    DOCUMENT_KEY,
    join_results,
    document_key,
    keyed_texts,
    scratch_tables,
    store,
    temp_column_name,
)
from scanledger.llm.paragraphs import SimilarityConfig, find_duplicate_paragraphs
from scanledger.llm.passages import find_duplicate_passages
from scanledger.llm.tasks import Columns, apply_text_udf
from scanledger.llm.words import LOWER_CASE, SPANS_TYPE, TokenizedTexts, remove_spans


def remove_repeated_text(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    verbatim: bool = True,
) -> DataFrame:
    """Return every row with duplicate spans removed from ``text``, plus columns describing the removals.

    Adds ``n_removed_words``, ``removed_spans`` (offsets into the original text) and ``duplicate_of``, the
    sorted ids of the earlier documents that contain the removed text. ``verbatim=False`` skips exact
    matching and removes whole paragraphs only.

    Null, empty and short texts are unchanged, as are rows with a null ``doc_id``, which cannot be ordered.
    Rows with the same id are not deduplicated against each other, and identical rows get identical
    results. A fully duplicated text becomes an empty string. Empty input produces empty output.
    """
    spark = documents.sparkSession
    texts = keyed_texts(documents).dropna()
    with scratch_tables(spark) as materialize_matches:
        with scratch_tables(spark) as materialize:
            matches = materialize_matches(
                find_duplicate_paragraphs(texts, config, materialize)
            )
        if verbatim:
            with scratch_tables(spark) as materialize:
                matches = matches.union(
                    materialize_matches(
                        find_duplicate_passages(texts, config.min_words, materialize)
                    )
                )
        spans_per_document = matches.groupBy(*DOCUMENT_KEY).agg(
            collect_set(struct("first_word", "n_words")).alias("removed_spans"),
            sort_array(collect_set("source_id")).alias("duplicate_of"),
        )
        repeats = store(spans_per_document)

    temp_column = temp_column_name()
    result = col(temp_column)
    affected_text = when(isnotnull("removed_spans"), col("text"))
    dedup_expr = apply_text_udf(
        _remove_duplicate_spans,
        f"text string, n_words long, spans {SPANS_TYPE}",
        col("removed_spans"),
        text=affected_text,
    )
    output_columns = {
        "text": coalesce(result["text"], "text"),
        "n_removed_words": result["n_words"],
        "removed_spans": result["spans"],
        "duplicate_of": coalesce("duplicate_of", array()),
    }
    return (
        join_results(documents, repeats, document_key())
        .withColumn(temp_column, dedup_expr)
        .withColumns(output_columns)
        .drop(temp_column)
    )


def _remove_duplicate_spans(
    texts: list[bytes], repeats: list[list[dict] | None]
) -> Columns:
    words = TokenizedTexts(texts, LOWER_CASE)
    duplicate_mask = words.marked_by(repeats)
    spans = words.spans(duplicate_mask)
    cleaned_texts = [
        remove_spans(text.decode(), text_spans) if text_spans else None
        for text, text_spans in zip(texts, spans)
    ]
    return {
        "text": cleaned_texts,
        "n_words": words.count(duplicate_mask),
        "spans": spans,
    }

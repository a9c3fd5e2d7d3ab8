"""OCR post-correction using a dictionary learned from the corpus.

Labels, month names and product words are recognized correctly far more often than not, so a rare word
that looks like a much more frequent one is corrected to that word. Words are grouped by a visual
similarity key (`outline`) rather than compared pairwise, and no word list has to be supplied or maintained.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    split_part,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from scanledger.functions.expressions import bind
from scanledger.functions.misreadings import LETTER_TO_DIGIT, as_digits, outline
from scanledger.functions.text import java_pattern, matches, words
from scanledger.operators.joins import skew_aware_join
from scanledger.operators.pages import PAGE_KEY
from scanledger.workspace import checkpoint

MIN_WORD_LENGTH = 2

_TOKEN = java_pattern(r"[\w$]++(?:[.,][\w$]++)*+°?|%")
_CORRECTION_KEY = ["misread", "context"]
_NUMERIC_CONTEXT = "<figure>"

_DIGIT = rf"[\d{''.join(LETTER_TO_DIGIT)}]"
_AMOUNT = rf"(?=.*\d){_DIGIT}+(?:[.,]{_DIGIT}{{3}})+"
_NUMBER = rf"(?=.*\d){_DIGIT}+|[Ol]"
# Candidate quantities: they never have a leading zero, and a trailing l after digits may mean litres.
_QUANTITY = rf"(?![O0].|\d+l\z)(?:{_NUMBER})"
# Numbers at least this long need no context. Shorter ones are disambiguated by the preceding token.
_MIN_DISTINCTIVE_LENGTH = 4


def learn_corrections(pages: DataFrame, min_frequency_ratio: int = 10) -> DataFrame:
    """Return one row per ``misread`` token and ``context``, with its ``corrected`` form and ``page_count``.

    A word is only corrected to one that appears on at least ``min_frequency_ratio`` times as many pages,
    and never for case alone. Letters become digits in numeric-only contexts, and elsewhere only if the
    resulting number is more frequent in the same context, so "5l" and "O2" are left unchanged.
    """
    token = col("misread")
    context = col("context")
    page_count = col("page_count")
    vocabulary = checkpoint(
        pages.select(explode(array_distinct(_tokens_in_context())).alias("unit"))
        .select(*_correction_key_columns())
        .filter((context != _NUMERIC_CONTEXT) | (as_digits(token) != token))
        .groupBy(*_CORRECTION_KEY)
        .agg(count("*").alias("page_count"))
    )
    numeric_candidates = vocabulary.filter(
        (as_digits(token) != token)
        & ((context == _NUMERIC_CONTEXT) | matches(token, _NUMBER))
    )
    replacement_counts = vocabulary.toDF("corrected", "context", "figure_count")
    numeric_corrections = (
        numeric_candidates.withColumn("corrected", as_digits(token))
        .join(replacement_counts, ["corrected", "context"], "left")
        .filter((context == _NUMERIC_CONTEXT) | (col("figure_count") > page_count))
        .select(*_CORRECTION_KEY, "corrected", page_count)
    )
    is_word = (
        (context == "")
        & (length(token) >= MIN_WORD_LENGTH)
        & token.rlike(r"\p{L}")
        & ~matches(token, _NUMBER)
    )
    word_counts = vocabulary.filter(is_word).withColumn("outline", outline(token))
    most_frequent_words = word_counts.groupBy("outline").agg(
        F.max(struct(page_count, token.alias("word"))).alias("usual")
    )
    word_corrections = (
        skew_aware_join(word_counts, most_frequent_words, "outline")
        .filter(
            (col("usual.page_count") >= page_count * min_frequency_ratio)
            & (lower("usual.word") != lower(token))
        )
        .select(*_CORRECTION_KEY, col("usual.word").alias("corrected"), page_count)
    )
    return word_corrections.union(numeric_corrections)


def evaluate_corrections(corrected_pages: DataFrame) -> DataFrame:
    """Score each page's ``recognized`` and corrected ``text`` against the ``proofread`` ground truth.

    ``misread`` counts the ground-truth words missing from the OCR output, and ``restored`` those that
    correction recovered. ``spoiled`` counts the correct words that it changed. Words are compared by
    occurrence count rather than position, so scan noise that shifts them does not affect the metrics.
    """
    versions = ("proofread", "recognized", "text")
    texts = corrected_pages.dropna(subset="proofread").select(
        "page_id", posexplode(array(*versions)).alias("at", "text")
    )
    count_aggs = (
        count(when(col("at") == index, col("word"))).alias(name)
        for index, name in enumerate(versions)
    )
    word_counts = (
        texts.withColumn("word", explode_outer(words(col("text"))))
        .groupBy("page_id", "word")
        .agg(*count_aggs)
    )
    correct_before = least("proofread", "recognized")
    correct_after = least("proofread", "text")
    return word_counts.groupBy("page_id").agg(
        F.sum("proofread").alias("word_count"),
        F.sum(col("proofread") - correct_before).alias("misread"),
        F.sum(greatest(correct_after - correct_before, lit(0))).alias("restored"),
        F.sum(greatest(correct_before - correct_after, lit(0))).alias("spoiled"),
    )


def correct_pages(pages: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply corrections to each page's ``text``, preserving its layout, and add ``correction_count``."""
    page_tokens = pages.select(
        *PAGE_KEY, posexplode(_tokens_in_context()).alias("at", "unit")
    )
    fixes_by_page = (
        skew_aware_join(
            page_tokens.select(*PAGE_KEY, "at", *_correction_key_columns()),
            corrections,
            _CORRECTION_KEY,
        )
        .groupBy(*PAGE_KEY)
        .agg(sort_array(collect_list(struct("at", "corrected"))).alias("fixes"))
    )
    fixes = col("fixes")

    def apply_fixes(tokens: Column) -> Column:
        def build_segment(fix: Column, index: Column) -> Column:
            end = coalesce(get(fixes, index + 1)["at"], size(tokens))
            return array_prepend(
                F.slice(tokens, fix["at"] + 2, end - fix["at"] - 1), fix["corrected"]
            )

        return concat(
            F.slice(tokens, 1, fixes[0]["at"]), flatten(transform(fixes, build_segment))
        )

    corrected_parts = zip_with(
        split("text", _TOKEN),
        bind(_tokens(), apply_fixes),
        lambda separator, token: concat_ws("", separator, token),
    )
    text = when(fixes.isNull(), col("text")).otherwise(array_join(corrected_parts, ""))
    return (
        pages.join(fixes_by_page, list(PAGE_KEY), "left")
        .withColumns({"text": text, "correction_count": zeroifnull(array_size(fixes))})
        .drop("fixes")
    )


def _tokens() -> Column:
    return regexp_extract_all("text", lit(_TOKEN), 0)


def _tokens_in_context() -> Column:
    """Pair each token with its context: the numeric marker, the preceding token for a short number, or none.

    Each pair is encoded as one string because Spark's ``array_distinct`` takes quadratic time on structs.
    """

    def annotate_tokens(tokens: Column) -> Column:
        def append_context(token: Column, index: Column) -> Column:
            prev_token = get(tokens, index - 1)
            next_token = get(tokens, index + 1)
            is_numeric_context = (next_token == "%") | (
                matches(token, _QUANTITY) & matches(next_token, _AMOUNT)
            )
            number_context = when(is_numeric_context, _NUMERIC_CONTEXT).when(
                length(token) < _MIN_DISTINCTIVE_LENGTH, prev_token
            )
            context = when(matches(token, _NUMBER), number_context).when(
                matches(token, _AMOUNT), _NUMERIC_CONTEXT
            )
            return concat_ws(" ", token, context)

        return transform(tokens, append_context)

    return bind(_tokens(), annotate_tokens)


def _correction_key_columns() -> list[Column]:
    return [
        split_part("unit", lit(" "), lit(position)).alias(name)
        for position, name in enumerate(_CORRECTION_KEY, start=1)
    ]

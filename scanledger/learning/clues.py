"""Feature extraction. Each row becomes an array of short strings, used as binary presence features."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rint,
    upper,
    zip_with,
)

from scanledger.functions.expressions import bind
from scanledger.functions.text import words


def document_clues() -> Column:
    """Extract word features from a document's full ``extracted_text``."""
    return _extract_words(col("extracted_text"))


def line_clues() -> Column:
    """Extract words from an invoice ``line``, plus word-shape bigrams for the order of codes, numbers and symbols."""
    line = col("line")
    return concat(_extract_words(line), bind(words(shape(line)), _bigrams))


def product_clues() -> Column:
    """Extract words from ``designation``, plus character trigrams of the first word (the product type in French).

    A single-character OCR error leaves most of a word's trigrams unchanged.
    """
    designation = col("designation")
    first_word = concat(
        lit("^"), upper(regexp_extract(designation, r"[\p{L}\d]+", 0)), lit("$")
    )
    return concat(
        _extract_words(designation), regexp_extract_all(first_word, lit("(?=(...))"), 1)
    )


def student_clues() -> Column:
    """Build student features: field of interest, skill levels, GPA in 0.5-point bins and age in 5-year bins."""
    features = {
        name: col(name)
        for name in ("interested_domain", "python_level", "sql_level", "java_level")
    }
    features |= {"gpa": rint(col("gpa") * 2), "age": rint(col("age") / 5)}
    return array(
        *(concat_ws("=", lit(name), value) for name, value in features.items())
    )


def shape(text: Column) -> Column:
    """Replace each run of uppercase letters with A, other letters with a and digits with 9: "Qté 12" -> "Aa 9"."""
    for pattern, symbol in (
        (r"[\p{L}&&\P{Lu}]+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\d+", "9"),
    ):
        text = regexp_replace(text, pattern, symbol)
    return text


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _bigrams(tokens: Column) -> Column:
    """Return token bigrams, padded with start and end markers."""
    return zip_with(
        array_prepend(tokens, "^"),
        array_append(tokens, "$"),
        lambda left, right: concat_ws(" ", left, right),
    )

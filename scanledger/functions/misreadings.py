"""Normalization of characters that OCR commonly confuses."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, translate

# Groups of visually similar characters. In addition, "m" is often misread as "rn".
CONFUSABLE_CHARS = (
    "il1I",
    "nru",
    "ec",
    "oO0",
    "tf",
    "aà",
    "S5$",
    "NM",
    "EF",
    "Z2",
    "B8",
)
# Maps letters that OCR emits in place of digits back to those digits.
LETTER_TO_DIGIT = {"O": "0", "C": "0", "l": "1", "Z": "2", "S": "5", "B": "8"}


def outline(word: Column) -> Column:
    """Map confusable characters to a canonical form, so "Tirnbre" and "Timbre" compare equal."""
    canonical_chars = "".join(group[0] * len(group) for group in CONFUSABLE_CHARS)
    return translate(
        replace(word, lit("m"), lit("rn")), "".join(CONFUSABLE_CHARS), canonical_chars
    )


def as_digits(figure: Column) -> Column:
    """Restore digits misread as letters in a value known to be numeric, such as "l42,2O0"."""
    return translate(
        figure, "".join(LETTER_TO_DIGIT), "".join(LETTER_TO_DIGIT.values())
    )

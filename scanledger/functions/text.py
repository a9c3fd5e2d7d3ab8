"""Unicode-aware text cleaning and pattern matching for French text.

Patterns throughout the package use ``\\s`` for Unicode whitespace (OCR emits non-breaking spaces),
``\\w`` for Unicode letters, digits and ``_``, ``\\d`` for 0-9 and ``.`` for any character except LF.
"""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substring,
    transform,
    translate,
    trim,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def java_pattern(
    pattern: str, *, ignore_case: bool = False, within_line: bool = False
) -> str:
    """Expand shorthand character classes to Java regex syntax. ``within_line`` excludes LF from ``\\s``."""
    char_classes = {
        r"\s": r"[\p{IsWhite_Space}&&[^\n]]" if within_line else r"\p{IsWhite_Space}",
        r"\S": r"\P{IsWhite_Space}",
        r"\w": r"[\p{L}\p{N}_]",
        r"\W": r"[^\p{L}\p{N}_]",
    }
    flags = "(?diu)" if ignore_case else "(?d)"
    return flags + re.sub(
        r"\\.", lambda match: char_classes.get(match[0], match[0]), pattern
    )


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_text(text: Column, lowercase: bool = False) -> Column:
    """Strip and optionally lowercase text for comparison."""
    return lower(strip(text)) if lowercase else strip(text)


def collapse_spaces(text: Column) -> Column:
    """Strip text and collapse each run of internal whitespace to a single space."""
    return trim(regexp_replace(text, java_pattern(r"\s+"), " "))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def normalize_line_endings(text: Column) -> Column:
    """Convert CRLF line endings to LF."""
    return replace(text, lit("\r\n"), lit("\n"))


def flatten_text(text: Column) -> Column:
    """Replace each LF with a space, without collapsing consecutive spaces."""
    return replace(text, lit("\n"), lit(" "))


def excerpt(text: Column, length: int = 300) -> Column:
    """Return the first ``length`` characters as a preview to display alongside the full text."""
    return substring(text, 1, length)


def join_values(values: Column, separator: str) -> Column:
    """Join an array into a string, returning null if the result is empty."""
    return null_if_empty(array_join(values, separator))


def words(text: Column) -> Column:
    """Split text into whitespace-delimited tokens, preserving order."""
    return regexp_extract_all(text, lit(java_pattern(r"\S+")), 0)


def fold(text: Column) -> Column:
    """Lowercase text and remove accents, whether precomposed or written as combining marks."""
    return regexp_replace(
        translate(lower(text), *_build_accent_mapping()), r"\p{M}", ""
    )


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return parallel strings mapping each precomposed lowercase character to its base character."""
    mapping = {}
    for char in map(chr, range(0xD800)):
        decomposed = unicodedata.normalize("NFD", char)
        base_chars = [
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        ]
        if decomposed != char and char == char.lower() and len(base_chars) == 1:
            mapping[char] = base_chars[0]
    return "".join(mapping), "".join(mapping.values())


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return text.rlike(java_pattern(rf"\A(?:{pattern})\z"))


def first_match(text: Column, pattern: str) -> Column:
    """Return the first match, or null if there is none."""
    return regexp_substr(text, lit(java_pattern(pattern)))


def capture(
    text: Column, pattern: str, group: int = 1, *, ignore_case: bool = False
) -> Column:
    """Extract and strip a capture group from the first match. Return null if nothing matches or it is blank."""
    return null_if_empty(
        strip(
            regexp_extract(text, java_pattern(pattern, ignore_case=ignore_case), group)
        )
    )


def line_captures(text: Column, pattern: str, *, ignore_case: bool = False) -> Column:
    """Return the non-null `capture` result of each line, in order, using a single pass over the text."""
    line_pattern = java_pattern(
        pattern + ".*", ignore_case=ignore_case, within_line=True
    )
    return array_remove(
        transform(regexp_extract_all(text, lit(line_pattern), 1), strip), ""
    )


def first_line_capture(
    text: Column, pattern: str, *, ignore_case: bool = False
) -> Column:
    """Return the first `line_captures` result, or null if there is none."""
    return get(line_captures(text, pattern, ignore_case=ignore_case), 0)


def groups(text: Column, pattern: str) -> Column:
    """Match at the start of the text and return all capture groups as an array (empty strings if no match).

    The regex runs once, whereas ``regexp_extract`` would run it once per group. Groups must not span lines.
    """
    replacement = "\n".join(
        f"${group + 1}"
        for group in range(re.compile(pattern.removesuffix(r"\z")).groups)
    )
    return split(
        regexp_replace(text, java_pattern(rf"\A(?:{pattern})?(?s:.*)"), replacement),
        "\n",
    )

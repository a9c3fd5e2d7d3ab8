"""Parse line items from French invoices with a strict pattern and a lenient fallback that repairs OCR errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_min,
    coalesce,
    col,
    get,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from scanledger.functions.expressions import bind
from scanledger.functions.numbers import parse_amount
from scanledger.functions.text import (
    groups,
    java_pattern,
    matches,
    null_if_empty,
    strip,
)
from scanledger.schemas import ITEM_COLUMNS

# A line item: product code, description, quantity, unit price, amount and VAT rate.
ITEM_PATTERN = r"([A-Z0-9-]+)\s+(.+?)\s+(\d+)\s+([\d.,]+)\s+([\d.,]+)\s+(\d+ ?%)"

# ITEM_PATTERN backtracks quadratically on a long non-matching line. This matches the same lines in linear time,
# by looking for the numeric fields only after the first token that could be a product code.
_ITEM_PREFILTER_PATTERN = r"\A(?>.*?[A-Z0-9-]\s).+?\s\d+\s+[\d.,]+\s+[\d.,]+\s+\d+ ?%"

_TABLE_SEPARATOR_PATTERN = r"[\s|!\[\]{}]+"
_REPAIR_CANDIDATE_PATTERN = rf"\A(?>.*?\d[.,]).*%(?:{_TABLE_SEPARATOR_PATTERN})?\z"
_MISREAD_DECIMALS_PATTERN = r"\d+[.,][\dCO]+"
_PRICE_PATTERN = r"(?:\d{1,3}(?: \d{3})+|\d+)[.,]\d+"
_QUANTITY_PATTERN = r"\d{1,9}"
_TRAILING_VAT_RATE_PATTERN = r" (\d+ ?%)\z"

EXACT = "exact"
REPAIRED = "repaired"
REJECTED = "rejected"


def parse_item(line: Column, recover: bool = False) -> Column:
    """Parse a line into a struct of ``status`` and the six item columns, or null if it contains no item.

    With ``recover``, a line that fails strict parsing is cleaned and parsed again. If it then looks
    like an item it is marked `REPAIRED`, or `REJECTED` with null values if its numeric fields cannot be parsed.
    """
    item = (
        coalesce(_parse_item_strict(line), parse_item_lenient(line))
        if recover
        else _parse_item_strict(line)
    )
    return when(line.contains("%"), item)


def parse_item_lenient(line: Column) -> Column:
    """Apply only the lenient fallback of `parse_item`.

    It treats the whole line as the item, whereas the strict parser searches within the line.
    """
    return when(
        line.rlike(java_pattern(_REPAIR_CANDIDATE_PATTERN)),
        bind(_clean_item_line(line), _parse_cleaned_line),
    )


def extract_line_items(lines: DataFrame, recover: bool = False) -> DataFrame:
    """Keep the item lines, and add ``status`` and the six item columns."""
    # Filtering on a plain column would make Spark evaluate the patterns a second time.
    return lines.select(
        "*", inline(array_compact(array(parse_item(col("line"), recover))))
    )


def recover_line_items(lines: DataFrame) -> DataFrame:
    """Run `extract_line_items`, including repaired and rejected lines."""
    return extract_line_items(lines, recover=True)


def extract_page_items(text: Column) -> Column:
    """Return a page's exact, repaired and rejected items as an array."""
    return array_compact(
        transform(split(text, "\n"), lambda line: parse_item(line, recover=True))
    )


def _build_item_struct(status: Column, *values: Column) -> Column:
    return struct(
        *(
            value.alias(name)
            for name, value in zip(("status", *ITEM_COLUMNS), (status, *values))
        )
    )


def _parse_item_strict(line: Column) -> Column:
    def to_item(captures: Column) -> Column:
        ref, designation, quantity, price, amount, rate = (
            captures[i] for i in range(len(ITEM_COLUMNS))
        )
        numeric_fields = (
            quantity.try_cast("int"),
            parse_amount(price),
            parse_amount(amount),
        )
        return _build_item_struct(
            lit(EXACT), ref, null_if_empty(strip(designation)), *numeric_fields, rate
        )

    return when(
        line.rlike(java_pattern(_ITEM_PREFILTER_PATTERN)),
        bind(groups(line, f".*?(?<![A-Z0-9-]){ITEM_PATTERN}"), to_item),
    )


def _clean_item_line(line: Column) -> Column:
    """Remove table borders and OCR noise, and replace a misread C or O in decimal places with zero."""

    def fix_misread_zeros(token: Column) -> Column:
        return when(
            matches(token, _MISREAD_DECIMALS_PATTERN), translate(token, "CO", "00")
        ).otherwise(token)

    normalized = trim(regexp_replace(line, java_pattern(_TABLE_SEPARATOR_PATTERN), " "))
    return array_join(transform(split(normalized, " "), fix_misread_zeros), " ")


def _parse_cleaned_line(line: Column) -> Column:
    def to_item(parsed_body: Column) -> Column:
        is_parsed = parsed_body.isNotNull()
        return _build_item_struct(
            when(is_parsed, REPAIRED).otherwise(REJECTED),
            when(is_parsed, substring_index(line, " ", 1)),
            *(
                parsed_body[name]
                for name in ("designation", "qte", "prix_unit", "montant")
            ),
            when(is_parsed, regexp_extract(line, _TRAILING_VAT_RATE_PATTERN, 1)),
        )

    body = regexp_extract(
        line, java_pattern(rf"\A[^ ]+ (.*){_TRAILING_VAT_RATE_PATTERN}"), 1
    )
    has_numeric_fields = line.rlike(_TRAILING_VAT_RATE_PATTERN) & line.rlike(
        r"\d[.,]\d"
    )
    return when(has_numeric_fields, bind(bind(body, _parse_item_body), to_item))


def _parse_item_body(body: Column) -> Column:
    """Split an item body into its description and numeric fields, or return null if it cannot be parsed.

    A space separates both columns and thousands, so "Ecran 24 2 400,000 800,000" may be 24 screens at
    2 400 or 2 at 400. Choose the candidate whose quantity times unit price is closest to its amount,
    breaking ties by shortest description.
    """

    def find_suffixes(pattern: str) -> Column:
        return regexp_extract_all(body, lit(rf" (?=({pattern})\z)"), 1)

    def parse_suffix(suffix: Column) -> Column:
        pattern = (
            rf"\A({_QUANTITY_PATTERN}) (?:({_PRICE_PATTERN}) )?({_PRICE_PATTERN})\z"
        )
        quantity, price, amount = (
            regexp_extract(suffix, pattern, group) for group in (1, 2, 3)
        )
        return struct(
            left(body, length(body) - length(suffix) - 1).alias("designation"),
            quantity.cast("int").alias("qte"),
            parse_amount(
                when(price != "", price).when(quantity.cast("int") == 1, amount)
            ).alias("prix_unit"),
            parse_amount(amount).alias("montant"),
        )

    def score_candidate(candidate: Column, index: Column) -> Column:
        diff = F.abs(candidate["qte"] * candidate["prix_unit"] - candidate["montant"])
        return struct(
            diff.isNull().alias("unknown"),
            diff.alias("gap"),
            index.alias("place"),
            candidate.alias("reading"),
        )

    with_price = transform(
        find_suffixes(f"{_QUANTITY_PATTERN} {_PRICE_PATTERN} {_PRICE_PATTERN}"),
        parse_suffix,
    )
    without_price = transform(
        find_suffixes(f"{_QUANTITY_PATTERN} {_PRICE_PATTERN}"), parse_suffix
    )
    return coalesce(
        array_min(transform(with_price, score_candidate))["reading"],
        get(without_price, 0),
    )

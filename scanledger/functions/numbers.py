"""Number parsing and formatting. Unparseable values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rint,
    try_divide,
    when,
)

from scanledger.functions.text import java_pattern, matches
from scanledger.schemas import MONEY

INTEGER = r"[+-]?\d+"
DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
NUMBER = DECIMAL + r"(?:[eE][+-]?\d+)?"

# Amount format used on invoices, such as "1 302,500".
PRINTED_AMOUNT = r"\d+(?:\s\d{3})*(?:[.,]\d+)?"

_INT_DIGITS = 10


def _matches_format(text: Column, pattern: str) -> Column:
    """Validate the format before casting, since Spark's casts also accept "NaN", "1d" and non-Latin digits."""
    return matches(text, f" *{pattern} *")


def read_money(text: Column) -> Column:
    """Parse a number with a dot as the decimal separator, rounding half up to three decimal places."""
    value = text.try_cast(MONEY)
    # Rescaling a decimal with a huge negative exponent would take minutes.
    is_negligible = F.abs(text.try_cast("double")) < 1e-4
    return when(_matches_format(text, DECIMAL), value).when(
        _matches_format(text, NUMBER),
        when(is_negligible, lit(0).cast(MONEY)).otherwise(value),
    )


def read_quantity(text: Column) -> Column:
    """Parse a whole number as a 32-bit integer: "2", "2.0" and "2e1" are valid, "2.5" is not."""
    value = text.try_cast("double")
    n_digits = length(btrim(regexp_replace(text, r"[eE].*|\D", ""), lit("0")))
    # With this few significant digits, a double reliably distinguishes integers from fractional values.
    is_integer = (n_digits == 0) | (
        (n_digits <= _INT_DIGITS) & (value != 0) & (value == rint(value))
    )
    return when(_matches_format(text, INTEGER), text.try_cast("int")).when(
        _matches_format(text, NUMBER) & is_integer, value.try_cast("int")
    )


def read_double(text: Column) -> Column:
    """Parse a finite floating-point number."""
    value = text.try_cast("double")
    return when(_matches_format(text, NUMBER) & (F.abs(value) < float("inf")), value)


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse digits with an optional sign. Return null for any other format or on overflow."""
    return when(matches(text, INTEGER), text.try_cast(data_type))


def coerce_number(text: Column, data_type: str) -> Column:
    """Parse a string as ``int``, ``double`` or money."""
    parsers = {"int": read_quantity, "double": read_double, MONEY: read_money}
    if data_type not in parsers:
        raise ValueError(
            f"Cannot read numbers as {data_type}; choose from {sorted(parsers)}"
        )
    return parsers[data_type](text)


def parse_amount(text: Column) -> Column:
    """Parse an invoice amount with a comma or dot decimal separator and whitespace thousands separators."""
    normalized = replace(
        regexp_replace(text, java_pattern(r"\s"), ""), lit(","), lit(".")
    )
    return when(
        matches(text, r"[+-]?[\d\s]*+[.,]?[\d\s]*+"), normalized.try_cast(MONEY)
    )


def vat_rate(label: Column) -> Column:
    """Extract the percentage from a VAT label, so "19 %" and "19%" yield the same rate."""
    return regexp_extract(label, r"\A(\d{1,2}) ?%\z", 1).try_cast("int")


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is zero."""
    return try_divide(numerator.cast("double") * 100, denominator.cast("double"))


def format_measure(value: Column, scale: int, unit: str) -> Column:
    """Round a value half up to ``scale`` decimal places and append its unit, as in "1250.50 TND"."""
    return concat(value.cast(f"decimal(38,{scale})").cast("string"), lit(unit))

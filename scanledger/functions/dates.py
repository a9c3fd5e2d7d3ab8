"""Date parsing and month arithmetic, independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat_ws,
    find_in_set,
    lit,
    substring_index,
    when,
)

from scanledger.functions.expressions import bind
from scanledger.functions.text import fold, groups, matches

# French month names in calendar order, with and without accents.
FRENCH_MONTHS = "janvier,février,mars,avril,mai,juin,juillet,août,septembre,octobre,novembre,décembre"
_UNACCENTED_MONTHS = FRENCH_MONTHS.replace("é", "e").replace("û", "u")

_FRENCH_DATE = r"\s*+(\d{1,2})\s*+\.?\s*+([^\s\d]++)\s*+((?!0000)\d{4})\s*\z"


def coerce_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return when(matches(text, r"(?!0000)\d{4}-\d\d-\d\d"), text.try_cast("date"))


def parse_french_date(text: Column) -> Column:
    """A real day written like "5. février 2024", in any case and with or without accents, else null."""

    def build_date(date_parts: Column) -> Column:
        day, name, year = (date_parts[i] for i in range(3))
        exact_index = find_in_set(name, lit(FRENCH_MONTHS))
        month = when(exact_index > 0, exact_index).otherwise(
            find_in_set(fold(name), lit(_UNACCENTED_MONTHS))
        )
        return when(year != "", concat_ws("-", year, month, day).try_cast("date"))

    return bind(groups(text, _FRENCH_DATE), build_date)


def month_label(date: Column) -> Column:
    """Format a date as yyyy-MM."""
    return substring_index(date.cast("string"), "-", 2)


def month_number(date: Column) -> Column:
    """Return the number of months since January of year 1, so consecutive months differ by one."""
    return (F.year(date) - 1) * 12 + F.month(date) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a `month_number` value."""
    return add_months(lit("0001-01-01").cast("date"), month_index)

"""Edge-case tests for the column functions."""

import re
import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, array_join, lit

from scanledger.functions import dates, misreadings, numbers, resume_fields, text
from tests.support import evaluate

D = Decimal

# This resume is synthetic test data.
RESUME = """Contact: lina.test@example.org, +216 20 000 000
https://www.linkedin.com/in/exemple, https://github.com/exemple
Licence en informatique
 Cycle ingénieur\t
Licence en informatique
Université Exemple
Outils: Python, MySQL, JavaScript, C++"""


def assert_column_results(spark, function, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def test_read_money_rounds_half_up_and_rejects_invalid_or_overflowing_values(spark):
    valid = {
        " 12.5 ": D("12.5"),
        "-0.0005": D("-0.001"),
        "5.": D(5),
        "+.5e1": D(5),
        "1e-999999999": D(0),
        "0e999": D(0),
    }
    invalid = [
        "12,500",
        "\t1",
        "1\n",
        "NaN",
        "1d",
        "٣",
        ".",
        "",
        None,
        "999999999999999.9995",
        "1e999999999",
    ]
    assert_column_results(spark, numbers.read_money, valid | dict.fromkeys(invalid))


def test_read_quantity_accepts_only_integers_in_range(spark):
    valid = {
        "2.0": 2,
        " -3 ": -3,
        "1.5e1": 15,
        "200e-2": 2,
        "-2147483648.0": -(2**31),
        "0" * 40 + "7": 7,
        "0e9": 0,
    }
    invalid = [
        "2.5",
        "2147483648",
        "2147483648.0",
        "1e-999",
        "2." + "0" * 40 + "1",
        "1e999",
        "2 u",
        "",
        None,
    ]
    assert_column_results(spark, numbers.read_quantity, valid | dict.fromkeys(invalid))


@settings(max_examples=10)
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{0,17}\.?[0-9]{0,6}([eE][+-]?[0-9]{1,2})?", fullmatch=True
        ),
        min_size=60,
    )
)
def test_number_parsing_matches_python_decimal(spark, texts):
    exact = [
        D(value) if re.fullmatch(numbers.NUMBER, value) else None for value in texts
    ]
    rounded = [
        value and value.quantize(D("0.001"), ROUND_HALF_UP, Context(200))
        for value in exact
    ]
    assert evaluate(spark, numbers.read_money, texts) == [
        v if v is None or abs(v) < 10**15 else None for v in rounded
    ]
    integers = [
        int(v) if v is not None and v == int(v) and -(2**31) <= v < 2**31 else None
        for v in exact
    ]
    assert evaluate(spark, numbers.read_quantity, texts) == integers


def test_parse_amount_handles_separators(spark):
    cases = {
        "1 302,500": D("1302.5"),
        "1\xa0302.5": D("1302.5"),
        "27,000": D(27),
        "1.234,500": None,
        ",": None,
    }
    assert_column_results(spark, numbers.parse_amount, cases)


def test_vat_rate_parses_labels(spark):
    assert_column_results(
        spark,
        numbers.vat_rate,
        {"19 %": 19, "7%": 7, "119 %": None, "19  %": None, "19 %\n": None},
    )


def test_coerce_number_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="float"):
        numbers.coerce_number(lit("1"), "float")


def test_format_measure_omits_thousands_separators(spark):
    cases = {
        "1250.495": "1250.50 TND",
        "-0.004": "0.00 TND",
        "1e14": "100000000000000.00 TND",
        None: None,
    }
    assert_column_results(
        spark,
        lambda value: numbers.format_measure(numbers.read_money(value), 2, " TND"),
        cases,
    )


def test_coerce_date_requires_strict_iso_format(spark):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        " 2024-02-09",
        "2024-02-09T00",
        "0000-01-01",
        "09/02/2024",
        "",
        None,
    ]
    valid = {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
    assert_column_results(spark, dates.coerce_date, valid | dict.fromkeys(invalid))


def test_parse_french_date_ignores_case_accents_and_spacing(spark):
    valid = ["5 août 2024", "05. AOUT 2024", "\xa05.Aoùt2024\n", "5 aou\u0302t 2024"]
    invalid = [
        "31 avril 2024",
        "0 mai 2024",
        "5 févr 2024",
        "5 a0ût 2024",
        "5 mai 0000",
        "5 mai 24",
        "",
        None,
    ]
    assert_column_results(
        spark,
        dates.parse_french_date,
        dict.fromkeys(valid, date(2024, 8, 5)) | dict.fromkeys(invalid),
    )


def test_month_arithmetic_crosses_year_boundaries(spark):
    def next_month(day):
        return dates.month_label(
            dates.month_start(dates.month_number(day.cast("date")) + 1)
        )

    assert_column_results(
        spark,
        next_month,
        {"2023-12-31": "2024-01", "0001-01-01": "0001-02", None: None},
    )


def test_trimming_and_tokenization_use_same_whitespace_characters(spark):
    (non_whitespace,) = evaluate(
        spark,
        lambda value: array_join(text.words(value), ""),
        ["".join(map(chr, range(0x3100)))],
    )
    assert set(map(chr, range(0x3100))) - set(non_whitespace) == set(text.WHITE_SPACE)
    assert_column_results(
        spark,
        lambda value: text.normalize_text(value, lowercase=True),
        {f"{text.WHITE_SPACE}À b\t": "à b"},
    )


def test_fold_matches_canonical_decomposition(spark):
    names = [
        "ÉQUIPE Çà Œuf",
        "İzmir",
        "Ἀθήνα",
        "Йод",
        "أَحمد",
        "Việt",
        "Ångström",
        "がぎ",
        "ß ø",
    ]
    decomposed = [unicodedata.normalize("NFD", name.lower()) for name in names]
    assert evaluate(spark, text.fold, names) == [
        "".join(c for c in name if not unicodedata.combining(c)) for name in decomposed
    ]


def test_line_captures_returns_first_match_within_each_line(spark):
    cases = {"A: 1 A: 2\nA:\n3\nA:\xa04\rA: 5": ["1", "4"], "": []}
    assert_column_results(
        spark, lambda value: text.line_captures(value, r"A:\s*(\d*)"), cases
    )


def test_flatten_text_and_excerpt(spark):
    assert_column_results(spark, text.flatten_text, {"a\n\n b\r\n": "a   b\r "})
    assert_column_results(spark, lambda value: text.excerpt(value, 2), {"😀é!": "😀é"})


def test_extracts_contact_fields(spark):
    assert_column_results(
        spark,
        resume_fields.first_email,
        {RESUME: "lina.test@example.org", "é@boîte.example.": "é@boîte.example."},
    )
    assert_column_results(
        spark,
        resume_fields.first_phone,
        {RESUME: "+216 20 000 000", "00216 20 000 000": None},
    )
    links = ["https://www.linkedin.com/in/exemple", "https://github.com/exemple"]
    assert_column_results(
        spark,
        lambda value: array(*resume_fields.extract_profile_links(value)),
        {RESUME: links},
    )


def test_first_email_matches_after_very_long_token(spark):
    assert evaluate(
        spark, resume_fields.first_email, ["x" * 500_000 + " a@b.example"]
    ) == ["a@b.example"]


def test_match_skills_matches_substrings_unless_whole_word_is_set(spark):
    assert_column_results(
        spark,
        resume_fields.match_skills,
        {RESUME: ["Python", "Java", "C", "C++", "R", "SQL", "MySQL"]},
    )
    assert_column_results(
        spark,
        lambda value: resume_fields.match_skills(value, whole_word=True),
        {RESUME: ["Python", "C++", "MySQL"]},
    )


def test_keyword_lines_returns_first_three_education_lines(spark):
    lines = ["Licence en informatique", "Cycle ingénieur", "Licence en informatique"]
    assert_column_results(
        spark, resume_fields.keyword_lines, {RESUME: lines, "Universite": []}
    )


def test_as_digits_replaces_confusable_letters(spark):
    # The OCR errors are synthetic.
    assert_column_results(
        spark,
        misreadings.as_digits,
        {"l42,2O0": "142,200", "3S,C00": "35,000", "2O21": "2021", "l9": "19"},
    )

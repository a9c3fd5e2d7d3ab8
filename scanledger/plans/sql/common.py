"""SQL expressions and subqueries shared by the reference queries."""

_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
_WORD_CHARS = r"\p{L}\p{N}_"
_FRENCH_MONTHS = "janvier fevrier mars avril mai juin juillet aout septembre octobre novembre decembre".split()

S = f"[{_WHITESPACE_CHARS}]"
W = f"[{_WORD_CHARS}]"
LABEL_SEPARATOR_PATTERN = f"[:{_WHITESPACE_CHARS}]"
AMOUNT_PATTERN = rf"(\d+(?:{S}\d{{3}})*(?:[.,]\d+)?)"
NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def char_class(members: str) -> str:
    """Build a regex character class with Unicode-aware ``\\s`` and ``\\w``."""
    return (
        "["
        + members.replace(r"\s", _WHITESPACE_CHARS).replace(r"\w", _WORD_CHARS)
        + "]"
    )


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{S}+|{S}+$', '', 'g')"


def extract_group(text: str, pattern: str, group: int = 1) -> str:
    match_expr = f"regexp_extract({text}, '{pattern}', {group})"
    return f"nullif({strip(match_expr)}, '')"


def number(text: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *{NUMBER_PATTERN} *') THEN try_cast(trim({text}) AS {data_type}) END"


def parse_money(text: str) -> str:
    return number(text, "DECIMAL(18,3)")


def parse_quantity(text: str) -> str:
    value = number(text, "DECIMAL(38,20)")
    return f"CASE WHEN {value} = floor({value}) THEN try_cast({value} AS INTEGER) END"


def parse_printed_money(text: str) -> str:
    return parse_money(f"replace(regexp_replace({text}, '{S}', '', 'g'), ',', '.')")


def rate(label: str) -> str:
    return rf"try_cast(regexp_extract({label}, '^(\d\d?) ?%$', 1) AS INTEGER)"


def parse_iso_date(text: str) -> str:
    is_well_formed = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} > '0001'"
    )
    return f"CASE WHEN {is_well_formed} THEN try_cast({text} AS DATE) END"


def parse_french_date(text: str) -> str:
    pattern = rf"^{S}*(\d\d?){S}*\.?{S}*([a-z]+){S}*(\d{{4}}){S}*$"
    day, month, year = (
        f"regexp_extract(lower(strip_accents({text})), '{pattern}', {group})"
        for group in (1, 2, 3)
    )
    return f"try_cast(nullif({year}, '0000') || '-' || list_position({_FRENCH_MONTHS}, {month}) || '-' || {day} AS DATE)"


def month(date: str) -> str:
    return f"strftime({date}, '%Y-%m')"


def money_sum(amount: str = "montant") -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(28,3)"


def integer_sum(value: str) -> str:
    return f"coalesce(sum({value}), 0)::BIGINT"


def first_non_null(column: str, order_by: str) -> str:
    return (
        f"first({column} ORDER BY {order_by}) FILTER ({column} IS NOT NULL) AS {column}"
    )


def last_non_null(column: str, order_by: str) -> str:
    return (
        f"last({column} ORDER BY {order_by}) FILTER ({column} IS NOT NULL) AS {column}"
    )


_NUMERIC_CASTS = f"{parse_quantity('qte')} AS qte, {parse_money('prix_unit')} AS prix_unit, {parse_money('montant')} AS montant"

LOAD_ORDER = "loaded_at, batch_id, line_no"

TYPED_LINES = f"(SELECT * REPLACE ({_NUMERIC_CASTS}) FROM achat)"

TYPED_INVOICES = f"(SELECT num_facture, {parse_iso_date('date')} AS date, code_client, fournisseur FROM facture)"

LATEST_HEADERS = f"""(
    SELECT * REPLACE ({parse_iso_date('date')} AS date) FROM (
        SELECT * FROM facture WHERE num_facture IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY num_facture ORDER BY loaded_at DESC, date DESC, code_client DESC, fournisseur DESC
        ) = 1
    )
)"""

LINES_WITH_HEADERS = f"""(
    SELECT l.*, h.date, h.code_client, h.fournisseur FROM {TYPED_LINES} l LEFT JOIN {LATEST_HEADERS} h USING (num_facture)
)"""

STAGED_LINES = f"(SELECT DISTINCT * REPLACE ({_NUMERIC_CASTS}, {parse_french_date('date')} AS date) FROM facture_temp)"


def find_connected_components(
    member_keys_query: str, max_members_per_key: int | None = None
) -> str:
    """Build a subquery mapping each ``member`` to the ``smallest`` member transitively linked by shared keys."""
    key_filter = (
        f"QUALIFY count(*) OVER (PARTITION BY key) <= {max_members_per_key}"
        if max_members_per_key
        else ""
    )
    return f"""(
        WITH RECURSIVE held AS (SELECT DISTINCT * FROM ({member_keys_query})),
        linking AS (SELECT * FROM held {key_filter}),
        reach (member, other) AS (
            SELECT member, member FROM held
            UNION SELECT reach.member, b.member FROM reach JOIN linking a ON a.member = other JOIN linking b USING (key)
        )
        SELECT member, min(other) AS smallest FROM reach GROUP BY member
    )"""


def parse_integer(text: str, data_type: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN try_cast({text} AS {data_type}) END"


def parse_csv_lines(table: str, sep: str) -> str:
    """Build a subquery that parses each raw CSV line in ``table`` into ``fields`` and adds an ``is_record`` flag."""
    return f"""(
        SELECT *, line_no <> 1 AND trim(line, ' ') <> '' AS is_record, [
            nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || '{sep}', '("(?:[^"]|"")*"|[^{sep}]*){sep}', 1)
        ] AS fields
        FROM {table}
    )"""

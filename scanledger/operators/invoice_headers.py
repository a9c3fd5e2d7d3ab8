"""Extract header fields from French invoices and forward-fill them within a page or document."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from scanledger.functions.aggregates import first_by, last_by
from scanledger.functions.text import capture
from scanledger.operators.pages import (
    DOCUMENT_KEY,
    PAGES_PER_SECTION,
    Scope,
    get_partition_columns,
)


@dataclass(frozen=True)
class HeaderRule:
    """Extraction rule for one header field. The pattern is only applied to lines that contain the literal label."""

    column: str
    label: str
    pattern: str
    first_wins: bool = False

    def on_line(self, line: Column) -> Column:
        """Extract this field's value from a line, or return null if it does not match."""
        return when(line.contains(self.label), capture(line, self.pattern))


# The labels printed on invoices and the pattern of the value that follows each.
SUPPLIER = HeaderRule(
    "fournisseur", "Fournisseur", r"Fournisseur[:\s]+(.*)", first_wins=True
)
INVOICE_NUMBER = HeaderRule(
    "num_facture", "N° VF", r"N° VF[:\s]*([A-Z]*\d+/\d+|[A-Z]+\d+)"
)
PLAIN_INVOICE_NUMBER = HeaderRule("num_facture", "N° VF", r"N° VF[:\s]+(\d+/\d+)")
DATE = HeaderRule("date", "Date", r"Date[:\s]+(\d{1,2}\.?\s*\w+\s*\d{4})")
CLIENT_CODE = HeaderRule("code_client", "Code Client", r"Code Client[:\s]+([A-Z0-9]+)")
CLIENT_NAME = HeaderRule("nom_client", "Nom Client", r"Nom Client[:\s]+(.*)")
CLIENT_ADDRESS = HeaderRule("adresse", "Adresse", r"Adresse[:\s]+(.*)")
TAX_ID = HeaderRule("mat_fiscal", "Mat. Fiscal", r"Mat\. Fiscal[:\s]+(\S*)")
PHONE = HeaderRule(
    "tel_fournisseur",
    "N° téléphone",
    r"N° téléphone\s*+[:-]?\s*(\d{2}[\s.]?\d{3}[\s.]?\d{3,4})",
)
FAX = HeaderRule(
    "fax_fournisseur", "Fax", r"Fax\s*+[:-]?\s*(\d{2}[\s.]?\d{3}[\s.]?\d{3,4})"
)
SUPPLIER_ADDRESS = HeaderRule("adresse_f", "Adresse", r"Adresse\s*[:-]?\s*(.*)")

# "Adresse" is the supplier's address on some layouts and the client's on others, hence two rule sets.
SUPPLIER_HEADER_RULES = (
    INVOICE_NUMBER,
    SUPPLIER,
    DATE,
    CLIENT_CODE,
    PHONE,
    SUPPLIER_ADDRESS,
    FAX,
)
CLIENT_HEADER_RULES = (
    PLAIN_INVOICE_NUMBER,
    DATE,
    CLIENT_CODE,
    CLIENT_NAME,
    CLIENT_ADDRESS,
    TAX_ID,
)


def extract_header_fields(lines: DataFrame, rules: Sequence[HeaderRule]) -> DataFrame:
    """Add one column per rule, populated on the lines that match it."""
    return lines.withColumns({rule.column: rule.on_line(col("line")) for rule in rules})


def extract_client_header_fields(lines: DataFrame) -> DataFrame:
    """Extract the invoice number, date and the client's code, name, address and tax id from each line."""
    return extract_header_fields(lines, CLIENT_HEADER_RULES)


def extract_supplier_header_fields(lines: DataFrame) -> DataFrame:
    """Extract the invoice number, date, client code and supplier details from each line."""
    return extract_header_fields(lines, SUPPLIER_HEADER_RULES)


def forward_fill_last(
    lines: DataFrame, columns: Sequence[str], scope: Scope = "page"
) -> DataFrame:
    """Forward-fill each column with its most recent non-null value within the page or document."""
    return forward_fill(lines, scope, last=columns)


def forward_fill_first(
    lines: DataFrame, columns: Sequence[str], scope: Scope = "page"
) -> DataFrame:
    """Forward-fill each column with its first non-null value in the page or document, overwriting later values."""
    return forward_fill(lines, scope, first=columns)


def forward_fill(
    lines: DataFrame, scope: Scope, first: Sequence[str] = (), last: Sequence[str] = ()
) -> DataFrame:
    """Combine `forward_fill_first` and `forward_fill_last` in a single window.

    Lines are windowed by page or section at most. The sections of a long document are filled in
    parallel, and then inherit values from one summary row per preceding section.
    """

    def build_fill_exprs(window: WindowSpec) -> dict[str, Column]:
        return {
            name: (F.first if name in first else F.last)(name, True).over(window)
            for name in (*first, *last)
        }

    partition_cols = list(get_partition_columns(scope))
    order_cols = ("block_no", "line_no")
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = lines.withColumns(build_fill_exprs(running_window))
    if scope == "page":
        return filled

    earlier_sections = (
        Window.partitionBy(*DOCUMENT_KEY)
        .orderBy("section")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inherited = (
        lines.filter(col("doc_pages") > PAGES_PER_SECTION)
        .groupBy(*partition_cols)
        .agg(
            *(first_by(name, *order_cols) for name in first),
            *(last_by(name, *order_cols) for name in last),
        )
        .withColumns(build_fill_exprs(earlier_sections))
        .select(*partition_cols, struct(*first, *last).alias("inherited"))
    )
    return (
        filled.join(inherited, partition_cols, "left")
        .withColumns({name: coalesce(f"inherited.{name}", name) for name in first})
        .withColumns({name: coalesce(name, f"inherited.{name}") for name in last})
        .drop("inherited")
    )

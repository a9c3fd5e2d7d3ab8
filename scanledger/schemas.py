"""Schemas of the input tables.

The French names come from the data exchange files: facture (invoice), fournisseur (supplier),
achat (purchase line), qte (quantity), prix_unit (unit price), montant (amount), tva (VAT).
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Dinar amounts have three decimal places.
MONEY = "decimal(18,3)"
MONEY_TOTAL = "decimal(28,3)"

ITEM_COLUMNS = ("ref", "designation", "qte", "prix_unit", "montant", "tva")
KEYED_FIELDS = ("num_facture", "fournisseur", "date", "code_client", "net_a_payer")
CONTACT_COLUMNS = ("adresse_f", "tel_fournisseur", "fax_fournisseur")


def build_string_schema(*names: str) -> Schema:
    """Build a schema in which every column is a string."""
    return dict.fromkeys(names, "string")


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


_ITEM_SCHEMA = {
    **build_string_schema(*ITEM_COLUMNS),
    "qte": "int",
    "prix_unit": MONEY,
    "montant": MONEY,
}

# Schemas of the extracted CSV files. Column names match the headers exactly.
SUPPLIER_ITEMS_SCHEMA = {
    **build_string_schema(
        "num_facture",
        "fournisseur",
        "date",
        "code_client",
        "tel_fournisseur",
        "adresse_F",
        "fax_fournisseur",
    ),
    **_ITEM_SCHEMA,
}
CLIENT_ITEMS_SCHEMA = {
    **build_string_schema(
        "num_facture", "date", "code_client", "nom_client", "adresse", "mat_fiscal"
    ),
    **_ITEM_SCHEMA,
}
STAGING_COLUMNS = tuple(name.lower() for name in SUPPLIER_ITEMS_SCHEMA)

_FILE_LINES_SCHEMA = {"file_name": "string", "line_no": "int", "line": "string"}
_LOAD_TIME_SCHEMA = {"loaded_at": "timestamp_ntz"}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "scan_files": {
        "object_key": "string",
        "modified_at": "timestamp_ntz",
        "content": "binary",
    },
    "raster_scans": {"object_key": "string", "content": "binary"},
    "page_images": {
        "doc_id": "string",
        "page_no": "int",
        "width": "int",
        "height": "int",
        "channels": "int",
        "pixels": "binary",
    },
    "ocr_dumps": {
        "source": "string",
        "written_at": "timestamp_ntz",
        "content": "string",
    },
    "ocr_texts": build_string_schema("filename", "extracted_text", "doc_type"),
    "line_labels": {"line_id": "bigint", **build_string_schema("line", "line_type")},
    "proof_pages": {"page_id": "bigint", **build_string_schema("text", "proofread")},
    "keyed_invoices": {
        **build_string_schema("filename", "layout", "extracted_text", *KEYED_FIELDS),
        "items": f"array<struct<{','.join(f'{name}:string' for name in ITEM_COLUMNS)}>>",
    },
    "cv_pages": {
        "fichier": "string",
        "page_no": "int",
        "page_count": "int",
        "received_at": "timestamp_ntz",
        **build_string_schema("text", "error"),
    },
    "facture_csv": _FILE_LINES_SCHEMA,
    "student_csv": _FILE_LINES_SCHEMA,
    "facture_temp": {
        "batch_id": "bigint",
        "line_no": "int",
        **_LOAD_TIME_SCHEMA,
        **build_string_schema(*STAGING_COLUMNS),
    },
    "achat": {
        "id": "bigint",
        **build_string_schema("num_facture", *ITEM_COLUMNS),
        **_LOAD_TIME_SCHEMA,
    },
    "facture": {
        **build_string_schema("num_facture", "date", "code_client", "fournisseur"),
        **_LOAD_TIME_SCHEMA,
    },
    "fournisseur": build_string_schema("fournisseur", *CONTACT_COLUMNS),
}

# Partition columns for parallel JDBC reads of the large tables.
SPLIT_COLUMNS = {
    "achat": "id",
    "facture": "num_facture",
    "facture_temp": "batch_id",
    "line_labels": "line_id",
}

"""Schemas of the input tables and files, as mappings from column name to Spark type."""

Schema = dict[str, str]

# Fields of the purchases and suppliers input files, in file order.
PURCHASE_FIELDS: Schema = {
    "purchase": "string",
    "region_code": "int",
    "min_publish_date": "string",
    "purchase_name": "string",
    "forsmallbiz": "string",
    "price": "double",
    "customer": "string",
    "okpd2_code": "int",
    "okpd2_names": "string",
    "item_descriptions": "string",
}
PARTICIPATION_FIELDS: Schema = {
    "purchase": "string",
    "supplier": "string",
    "is_winner": "int",
}
FIELDS_BY_KIND = {"purchases": PURCHASE_FIELDS, "suppliers": PARTICIPATION_FIELDS}

TABLES: dict[str, Schema] = {
    "purchases": {
        "record_id": "bigint",
        **PURCHASE_FIELDS,
        "loaded_at": "timestamp_ntz",
    },
    "participations": {
        "record_id": "bigint",
        **PARTICIPATION_FIELDS,
        "loaded_at": "timestamp_ntz",
    },
    "word_forms": {"surface": "string", "lemma": "string", "pos": "string"},
    "csv_lines": {
        "line_id": "bigint",
        "kind": "string",
        "file_name": "string",
        "line_no": "int",
        "line": "string",
    },
    "evaluate_bids": {
        "row_index": "bigint",
        "purchase": "bigint",
        "supplier": "bigint",
        "is_winner": "int",
        "region_code": "int",
        "min_publish_date": "string",
        "forsmallbiz": "int",
        "price": "double",
        "customer": "bigint",
        "okpd2_code": "int",
        "vectorized": "string",
    },
    "submission_lists": {"supplier": "bigint", "purchases": "string"},
    "holdout_scores": {
        "purchase": "bigint",
        "supplier": "bigint",
        "model": "string",
        "variant": "string",
        "label": "int",
        "score": "double",
    },
    "model_saves": {
        "save_id": "bigint",
        "model": "string",
        "supplier": "bigint",
        "saved_at": "timestamp_ntz",
        "params": "string",
    },
    "api_requests": {
        "request_id": "bigint",
        "session_id": "bigint",
        "requested_at": "timestamp_ntz",
        "route": "string",
        "user_id": "bigint",
    },
}


class SchemaError(ValueError):
    """Raised when an input does not have the expected columns."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def to_cast_exprs(schema: Schema) -> list[str]:
    """Build expressions that select the schema's columns and cast them to their declared types."""
    return [f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items()]

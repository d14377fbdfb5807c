"""Declared schemas for all input tables."""

from collections.abc import Mapping

from payloom.erp import ERPS, SAP
from payloom.errors import SchemaError
from payloom.schema import COMMON_TYPES

DECLARED_SCHEMAS: dict[str, dict[str, str]] = {
    **{erp.table: erp.bronze_types for erp in ERPS},
    "sap_change_feed": {
        "change_seq": "bigint",
        "change_type": "string",
        "changed_at": "timestamp_ntz",
        "arrived_at": "timestamp_ntz",
        **COMMON_TYPES,
        **dict.fromkeys(SAP.own_columns, "string"),
    },
    "baan_extract_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "arrived_at": "timestamp_ntz",
        "raw_line": "string",
    },
    "hourly_batch_records": {
        "record_id": "bigint",
        "source_system": "string",
        "batch_id": "bigint",
        "arrived_at": "timestamp_ntz",
        "payload": "string",
    },
    "fx_rates": {
        "rate_date": "date",
        "currency_code": "string",
        "usd_rate": "decimal(12,6)",
    },
    "gl_account_map": {
        "source_system": "string",
        "gl_account": "string",
        "account_code": "string",
    },
    "chart_of_accounts": {
        "account_code": "string",
        "account_name": "string",
        "parent_code": "string",
    },
    "cost_center_map": {"old_cost_center": "string", "new_cost_center": "string"},
    "field_mappings": {
        "source_system": "string",
        "source_column": "string",
        "target_column": "string",
        "target_type": "string",
        "is_required": "boolean",
        "value_map": "array<struct<raw_value:string,silver_value:string>>",
    },
    "vendor_pair_reviews": {
        "review_id": "bigint",
        "source_a": "string",
        "vendor_id_a": "string",
        "source_b": "string",
        "vendor_id_b": "string",
        "same_firm": "boolean",
        "reviewed_at": "timestamp_ntz",
    },
}

_COLUMN_ALIASES = {erp.table: erp.aliases for erp in ERPS}


def to_ddl(types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())


def get_accepted_names(table: str) -> dict[str, list[str]]:
    """Map each declared column of ``table`` to its accepted names (case-insensitive): its own and any alias."""
    aliases = _COLUMN_ALIASES.get(table, {})
    return {
        column: [column, *filter(None, [aliases.get(column)])]
        for column in DECLARED_SCHEMAS.get(table, {})
    }


def resolve_column_names(
    table: str, actual_types: Mapping[str, str], file_path: str | None = None
) -> dict[str, str]:
    """Map each declared column of ``table`` to its stored name in ``actual_types``.

    Raises:
        SchemaError: if declared columns are missing or have the wrong type. Lists them all, with the table or ``file_path``.
    """
    stored_names = {name.lower(): name for name in actual_types}
    column_mapping, errors = {}, []
    for column, accepted_names in get_accepted_names(table).items():
        expected_type, matches = DECLARED_SCHEMAS[table][column], [
            stored_names[name] for name in accepted_names if name in stored_names
        ]
        if matches:
            column_mapping[column] = matches[0]
        else:
            errors.append(f"column {column} is missing")
        errors += [
            f"column {name} is {actual_types[name]}, not {expected_type}"
            for name in matches
            if actual_types[name] != expected_type
        ]
    if errors:
        raise SchemaError(f"{file_path or table}: {'; '.join(errors)}")
    return column_mapping

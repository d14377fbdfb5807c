"""Generate input tables with ties, boundary values and malformed records.

All data is synthetic, including the deliberately corrupted names, CSV lines and payloads.
Values are drawn from low-cardinality sets so that keys collide and every tie-breaker is exercised.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from payloom.erp import BAAN, ERPS, ORACLE, SAP, WORKDAY, Erp
from payloom.schema import COMMON_COLUMNS
from tests.support import to_bronze_row, write_tables

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_TEXTS = (
    None,
    None,
    "",
    "  ",
    "x" * 210,
    "a\tb",
    'it\'s \\ "so"',
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
)

_NAMES = (
    "Example Freight Ltd",
    "EXAMPLE-FREIGHT LTD.",
    "Exmaple Freight Ltd",
    "Example Freigt Ltd",
    "Müller Stahl GmbH",
    "Muller Stahl GmbH",
    "Müller Stahl GmbH",
    "MÃ¼ller Stahl GmbH",
    "M\N{REPLACEMENT CHARACTER}ller Stahl GmbH",
    "---",
)
_AMOUNTS = (
    "0.00",
    "0.01",
    "-0.05",
    "-100.00",
    "-100.00",
    "-250.00",
    "2000.01",
    "500000.00",
    "500000.01",
    "-900000.00",
)
_DATES = (
    *(date(2025, 1, 1) + timedelta(days) for days in (-1, 0, 6, 7, 8, 15)),
    date(2023, 5, 1),
    date(2025, 4, 1),
)
_TIMESTAMPS = (
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 1, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 31, 23),
    datetime(2025, 4, 1),
    datetime(2025, 6, 1),
)
_OFFSETS = tuple(
    timedelta(hours=hours, microseconds=micros)
    for hours in (0, 2, 36, 48)
    for micros in (0, 0, -1, 1)
)
_UNPARSEABLE_VALUES = (
    "2025-02-30",
    "2025-1-5",
    "0000-01-01",
    "2025-01-01 24:00:00",
    "1.234",
    "1e3",
    "+5",
    " 5",
    "5.",
    "n/a",
)


def write_messy_tables(data_dir: Path, seed: int, num_rows: int = 250) -> str:
    rng = random.Random(seed)
    return write_tables(
        data_dir,
        **{erp.table: _make_bronze_rows(rng, erp, num_rows) for erp in ERPS},
        sap_change_feed=_make_change_feed(rng, num_rows),
        baan_extract_lines=_make_extract_lines(rng, num_rows),
        hourly_batch_records=_make_hourly_records(rng, num_rows),
        field_mappings=_make_field_mappings(rng),
        **_make_lookups(),
    )


def _make_invoice(rng: random.Random, erp: Erp) -> dict:
    def sample_text(*candidates: str):
        return rng.choice(candidates if rng.random() < 0.9 else _EDGE_CASE_TEXTS)

    def maybe_null(value):
        return value if rng.random() < 0.93 else None

    vendor_number = rng.choice([1, 1, rng.randrange(40)])
    invoice_date = rng.choice(_DATES)
    aging_boundary_date = date(2025, 6, 30) - timedelta(
        rng.choice([0, 1, 30, 31, 60, 61, 90, 91])
    )
    return {
        "invoice_id": sample_text(
            "BAN-001",
            "WD-001\n",
            f"BAN-{rng.randrange(300)}",
            f"WD-{rng.randrange(300)}",
        ),
        "invoice_number": sample_text(
            "UNKNOWN", *(f"WD-AP-{rng.randrange(9900, 10100)}" for _ in range(3))
        ),
        "vendor_id": sample_text(f"BV-{vendor_number:03}"),
        "vendor_name": (
            sample_text(*_NAMES)
            if vendor_number == 1
            else f"Supplier no. {vendor_number + rng.randrange(2)}"
        ),
        "invoice_date": maybe_null(invoice_date),
        "due_date": maybe_null(
            rng.choice(
                [
                    aging_boundary_date,
                    invoice_date + timedelta(rng.choice([-1, 0, 30, 60])),
                ]
            )
        ),
        "invoice_amount": maybe_null(
            Decimal(
                rng.choice(["100.00", "100.00", "250.00", *rng.sample(_AMOUNTS, 2)])
            )
        ),
        "currency_code": sample_text("EUR", "EUR", "EUR", "EUR", "USD", "GBP", "usd"),
        "payment_terms": sample_text(*erp.terms, "NET30", "N60", "Net 30", "N30 "),
        "po_number": sample_text("WPO-0001", "WPO-0001", "WPO-0001", "WPO-2"),
        "line_description": sample_text(
            "Pallet haulage", 'Depot delivery, "rush"', "#1 \\scans\\"
        ),
        "gl_account": sample_text("GL-100", "GL-200", "LA-3000", "GL-4000", "GL-500"),
        "cost_center": sample_text(
            "BC-10", "BC-11", "BC-12", "BC-1Z", "BC-100", "bc-10", "BC-10\n", "WCC-A100"
        ),
        "approval_status": sample_text(
            *erp.statuses, "APPROVED", "PENDING", "POSTED", "In Review", "approuvé"
        ),
        "created_at": maybe_null(rng.choice(_TIMESTAMPS)),
        "source_identifier": sample_text("WD-T1", "WD-T2"),
        "document_kind": sample_text("RE", "KR"),
        "loaded_at": rng.choice(_TIMESTAMPS) + rng.choice(_OFFSETS),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 6
    rng.shuffle(rows)
    return rows


def _make_bronze_rows(rng: random.Random, erp: Erp, num_rows: int) -> list[dict]:
    rows = [_make_invoice(rng, erp) for _ in range(num_rows)]
    rows[-1]["invoice_amount"] = Decimal("9999999999999999.99")
    if erp is BAAN:
        rows = list(
            {
                (row["invoice_id"], row["loaded_at"]): row
                for row in rows
                if row["invoice_id"]
            }.values()
        )
    return _with_duplicates(rng, [to_bronze_row(erp, row) for row in rows])


def _make_change_feed(rng: random.Random, num_rows: int) -> list[dict]:
    changes = []
    for change_seq in range(-5, num_rows):
        row = _make_invoice(rng, SAP)
        change = {
            "change_seq": change_seq,
            "change_type": rng.choice("IUUUDd"),
            "changed_at": rng.choice(_TIMESTAMPS) + rng.choice(_OFFSETS),
            "arrived_at": row["loaded_at"],
            "invoice_id": row["invoice_id"] or "",
        }
        changes.append(row | to_bronze_row(SAP, row) | change)
    return _with_duplicates(rng, changes)


def _make_raw_fields(rng: random.Random, erp: Erp) -> dict:
    record = to_bronze_row(erp, _make_invoice(rng, erp))
    fields = {}
    for name, data_type in erp.record_types.items():
        is_malformed = data_type != "string" and rng.random() < 0.05
        fields[name] = (
            rng.choice(_UNPARSEABLE_VALUES)
            if is_malformed
            else None if record[name] is None else str(record[name])
        )
    return fields


def _make_extract_lines(rng: random.Random, num_rows: int) -> list[dict]:
    def format_csv_field(value: str | None) -> str:
        value = (value or "").strip("\n")
        return (
            '"' + value.replace('"', '""') + '"'
            if set(value) & set('",') or rng.random() < 0.1
            else value
        )

    lines = []
    for index in range(num_rows):
        line = ",".join(map(format_csv_field, _make_raw_fields(rng, BAAN).values()))
        offset = rng.randrange(len(line))
        malformed_lines = [
            "",
            " ",
            line[:offset],
            line + ",",
            line[:offset] + '"' + line[offset:],
            "#" + line,
            " " + line,
        ]
        lines.append(
            {
                "file_name": f"ap_{index % 3}.csv",
                "line_no": index // 3 + 1,
                "arrived_at": _TIMESTAMPS[-1 - index % 3 // 2],
                "raw_line": line if rng.random() < 0.7 else rng.choice(malformed_lines),
            }
        )
    return [
        *lines,
        lines[0]
        | {"file_name": "header_only.csv", "raw_line": "\N{BYTE ORDER MARK}ID"},
    ]


def _make_hourly_records(rng: random.Random, num_rows: int) -> list[dict]:
    records = []
    for record_id in range(num_rows):
        erp = rng.choice([ORACLE, WORKDAY])
        fields = {
            name.upper(): value
            for name, value in _make_raw_fields(rng, erp).items()
            if rng.random() < 0.9
        }
        if rng.random() < 0.5:
            alias_values = _make_raw_fields(rng, ORACLE)
            fields |= {
                alias.upper(): alias_values[name]
                for name, alias in ORACLE.aliases.items()
            }
        if rng.random() < 0.3:
            key = rng.choice([*fields, "LOADED_AT", "wd_memo", "a.b", ""])
            fields[key] = rng.choice([12, 12345678.25, True, {"WD_MEMO": [1.5, None]}])
        payload = json.dumps(
            fields, ensure_ascii=rng.random() < 0.5, separators=(",", ":")
        )
        malformed_payloads = [
            None,
            "",
            "{}",
            "null",
            "timed out",
            payload[:-1],
            payload + "}",
            payload * 2,
            f"[{payload}]",
        ]
        records.append(
            {
                "record_id": record_id,
                "source_system": erp.name if rng.random() < 0.95 else "oracle",
                "batch_id": record_id // 40,
                "arrived_at": datetime(2025, 7, 15) + rng.choice(_OFFSETS),
                "payload": (
                    payload
                    if rng.random() < 0.75
                    else rng.choice([*malformed_payloads, f" {payload}\n"])
                ),
            }
        )
    return _with_duplicates(rng, records)


def _make_field_mappings(rng: random.Random) -> list[dict]:
    def make_value_map(*pairs):
        return [
            pair and {"raw_value": pair[0], "silver_value": pair[1]} for pair in pairs
        ]

    edge_case_maps = (
        [],
        make_value_map(
            None,
            (None, "X"),
            ("EUR", None),
            ("", "it's \\"),
            ("", "later"),
            ("WD-T1", "US"),
        ),
    )
    rows = []
    for erp in (SAP, BAAN, WORKDAY):
        default_targets = dict(zip(erp.common_columns, COMMON_COLUMNS))
        for source_column in (
            *erp.bronze_types,
            "no_such_column",
            erp.common_columns[0].upper(),
        ):
            target_column = default_targets.get(source_column)
            value_map = (
                make_value_map(*erp.statuses.items())
                if target_column == "approval_status"
                else None
            )
            if target_column is None or rng.random() < 0.2:
                target_column = rng.choice(
                    [None, "source_system", "VENDOR_ID", *COMMON_COLUMNS]
                )
            rows.append(
                {
                    "source_system": erp.name,
                    "source_column": source_column,
                    "target_column": target_column,
                    "is_required": True,
                    "value_map": (
                        value_map if rng.random() < 0.8 else rng.choice(edge_case_maps)
                    ),
                }
            )
    return [*rows, rows[0] | {"source_system": "oracle"}]


def _make_lookups() -> dict[str, list[dict]]:
    def make_table(column_names: str, *rows: tuple) -> list[dict]:
        return [dict(zip(column_names.split(), row, strict=True)) for row in rows]

    hierarchy = [
        (f"A{level}", f"Level {level}", f"A{level - 1}" if level else None)
        for level in range(11)
    ]
    cycle = [
        ("L1", "Loop", "L2"),
        ("L2", "Loop", "L3"),
        ("L3", "Loop", "L1"),
        ("T", "Into the loop", "L1"),
    ]
    account_map = {
        "GL-100": "A10",
        "GL-200": "A3",
        "LA-3000": "T",
        "GL-4000": "NOT-IN-CHART",
        "": "L2",
    }
    return {
        "fx_rates": make_table(
            "rate_date currency_code usd_rate",
            (date(2024, 12, 1), "EUR", Decimal("1.100000")),
            (date(2025, 1, 7), "EUR", Decimal("0.500000")),
            (date(2025, 1, 8), "EUR", Decimal("1.000001")),
            (date(2025, 1, 1), "GBP", Decimal("999999.999999")),
            (date(2025, 1, 1), "USD", Decimal("2.000000")),
        ),
        "gl_account_map": make_table(
            "source_system gl_account account_code",
            *(
                (erp.name, *pair)
                for erp in (SAP, BAAN, WORKDAY)
                for pair in account_map.items()
            ),
            (ORACLE.name, "GL-100", "S"),
        ),
        "chart_of_accounts": make_table(
            "account_code account_name parent_code",
            *hierarchy,
            *cycle,
            ("S", "Own parent", "S"),
            ("O", "Orphan", "?"),
        ),
        "cost_center_map": make_table(
            "old_cost_center new_cost_center",
            ("BC-10", "BC-11"),
            ("BC-11", "BC-100"),
            ("BC-12", "BC-12"),
        ),
    }

"""Tests that compare the strict parsers with Python's. All input is synthetic, and any corruption is deliberate."""

import csv
import json
import random
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from payloom.functions.dates import seconds_between, timestamp
from payloom.functions.parsing import (
    parse_csv_fields,
    parse_json_entries,
    parse_json_record,
    parse_typed_value,
)
from payloom.functions.text import sql_string
from payloom.operators.frames import create_small_df

TEXT = "text"


def read(spark, texts, expression) -> dict:
    return dict(
        create_small_df(spark, zip(texts), "text string")
        .select(TEXT, expression)
        .collect()
    )


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "date",
            {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)},
            [
                "2025-02-29",
                "0000-01-01",
                "2025-1-01",
                "2025-01-01\n",
                " 2025-01-01",
                "2025-01-01T",
                "20250101",
                "",
            ],
        ),
        (
            "timestamp_ntz",
            {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)},
            [
                "2025-03-09",
                "2025-03-09T02:30:00",
                "2025-03-09 24:00:00",
                "2025-03-09 23:59:60",
                "2025-03-09 02:30:00Z",
            ],
        ),
        (
            "decimal(18,2)",
            {
                "-0": 0,
                "007.5": Decimal("7.5"),
                "9999999999999999.99": Decimal("9999999999999999.99"),
            },
            [
                "1.234",
                "1.",
                ".5",
                "+1",
                "1-",
                "1e3",
                "1,5",
                "0" * 17,
                "\N{ARABIC-INDIC DIGIT ONE}",
                "NaN",
            ],
        ),
    ],
)
def test_parse_typed_value_accepts_only_supported_formats(
    spark, kind, readable, unreadable
):
    values = read(spark, [*readable, *unreadable], parse_typed_value(F.col(TEXT), kind))
    assert values == readable | dict.fromkeys(unreadable)


def test_csv_fields_round_trip(spark):
    rng = random.Random(0)
    chars = [
        "a",
        "é",
        ",",
        '"',
        "\\",
        " ",
        "\t",
        "#",
        "'",
        "\r",
        "\n",
        "\0",
        "\N{BYTE ORDER MARK}",
        chr(0xFFFF),
    ]

    def encode_field(value):
        return (
            '"' + value.replace('"', '""') + '"'
            if set(value) & set('",') or rng.random() < 0.3
            else value
        )

    records = [
        ["".join(rng.choices(chars, k=rng.randrange(4))) for _ in range(3)]
        for _ in range(5000)
    ]
    records.append(["a", '"x,' * 50_000, "c"])
    expected = {",".join(map(encode_field, record)): record for record in records}
    assert read(spark, expected, parse_csv_fields(F.col(TEXT))) == expected


def test_all_short_csv_lines_are_split_correctly_or_rejected_for_bad_quoting(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]

    def count_fields(line):
        """Return the field count, or None if no valid quoting of the parsed fields reproduces the line."""
        (fields,) = csv.reader([line])
        quoting_variants = (
            [
                '"' + value.replace('"', '""') + '"',
                *([] if set(value) & set('",') else [value]),
            ]
            for value in fields
        )
        return (
            len(fields) if line in map(",".join, product(*quoting_variants)) else None
        )

    assert read(spark, lines, F.array_size(parse_csv_fields(F.col(TEXT)))) == {
        line: count_fields(line) for line in lines
    }


def test_json_parsers_accept_only_well_formed_objects(spark):
    rng = random.Random(0)
    valid_json = '{"A":"x\\n\\u00e9","B":[1,{"C":null}],"D":{"A":-1.5e3},"E":true}'
    payloads = {
        valid_json,
        "{}",
        "[]",
        "null",
        "",
        " ",
        "{'A':'x'}",
        '{"A":NaN}',
        "{},{}",
        "{}]",
        '{},{"payloom:end":"1"}]',
    }
    for _ in range(20_000):
        start = rng.randrange(len(valid_json) + 1)
        noise = "".join(rng.choices('{}[]",:\\ \t\nx0', k=rng.randrange(3)))
        payloads.add(
            valid_json[:start]
            + noise
            + valid_json[start + rng.choice([0, 0, 1, 2, 5, 99]) :]
        )

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload, parse_constant=int), dict)
        except ValueError:
            return False

    parsed_flags = F.struct(
        parse_json_record(F.col(TEXT), "AB").isNotNull(),
        parse_json_entries(F.col(TEXT)).isNotNull(),
    )
    results = read(spark, payloads, parsed_flags)
    assert [
        payload
        for payload in payloads
        if results[payload] != (is_json_object(payload),) * 2
    ] == []


def test_sql_string_escapes_special_characters(spark):
    texts = ["", "it's", "\\", "\\n", "\n", "${spark.master}", "{x}", "%_"]
    assert list(spark.range(1).selectExpr(*map(sql_string, texts)).first()) == texts


def test_seconds_between_rounds_down_across_dst_transition(spark):
    start = timestamp(datetime(2025, 3, 9, 1, 0, 0, 1))
    end = timestamp(datetime(2025, 3, 9, 4))
    assert spark.range(1).select(
        seconds_between(start, end), seconds_between(end, start)
    ).first() == (10799, -10800)

"""Strict parsers for raw source text. Malformed input yields null and is never coerced."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from payloom.functions.text import is_full_match

# Source formats for typed values. Year 0000 is invalid.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "decimal(18,2)": r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?",
}

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\.)*+"'
_JSON_NEXT_NUMBER_PATTERN = (
    rf'\G((?:{_JSON_STRING_PATTERN}|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
)
# These Unicode noncharacters are reserved for internal use, so source text never starts with them.
_NUMBER_SENTINEL = "\ufdd0\ufdef"


def parse_typed_value(text: Column, data_type: str) -> Column:
    """Parse ``text`` as a date, timestamp or decimal. Return null if the format or value is invalid."""
    return F.when(
        is_full_match(text, _TYPE_PATTERNS[data_type]), text.try_cast(data_type)
    )


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Return null if the line has an unclosed or misplaced quote.

    Spark's CSV reader is unsuitable here: it silently repairs malformed lines and alters some valid ones.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    has_valid_quotes = is_full_match(
        line, f"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quotes, F.transform(raw_fields, unquote)
    )


def parse_json_entries(payload: Column) -> Column:
    """Return the top-level key-value pairs of a JSON object in order, or null for any other input."""
    return F.when(
        _is_json_object(payload),
        F.map_entries(F.from_json(payload, "map<string,string>")),
    )


def parse_json_record(payload: Column, keys: Sequence[str]) -> Column:
    """Extract ``keys`` into a struct of strings. Return null unless the payload is a single valid JSON object.

    Non-string values are returned as JSON text. Spark would parse an unquoted 12345678.90 as a double and render
    it as 1.23456789E7, so payloads with unquoted decimals take a slower path that preserves the original digits.
    """
    schema = "struct<" + ",".join(f"`{key}`:string" for key in keys) + ">"
    has_decimals = payload.rlike(r"[:,\[]\s*-?[0-9]+[.eE]")
    lossless_payload = F.when(has_decimals, _quote_json_values(payload)).otherwise(
        payload
    )
    return F.when(_is_json_object(payload), F.from_json(lossless_payload, schema))


def _quote_json_values(payload: Column) -> Column:
    """Quote every value of a JSON object. Numbers at any depth are parsed as sentinel-prefixed strings."""
    tagged_payload = F.regexp_replace(
        payload, _JSON_NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2"'
    )
    entries = F.map_entries(F.from_json(tagged_payload, "map<string,string>"))

    def serialize_entry(entry: Column) -> Column:
        value = F.regexp_replace(
            entry["value"], rf'\A{_NUMBER_SENTINEL}|"{_NUMBER_SENTINEL}([^"]*+)"', "$1"
        )
        return F.btrim(F.to_json(F.create_map(entry["key"], value)), F.lit("{}"))

    return F.concat(
        F.lit("{"), F.array_join(F.transform(entries, serialize_entry), ","), F.lit("}")
    )


def _is_json_object(payload: Column) -> Column:
    """Check whether the payload is exactly one well-formed JSON object.

    ``from_json`` ignores syntax errors inside a value and any content after the first value. The payload must
    therefore parse as exactly one array element, both with and without another element after it. The regex
    rejects single-quoted strings and unescaped control characters, which Spark would otherwise accept.
    """

    def count_elements(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), payload, F.lit(suffix)))

    has_valid_strings = is_full_match(
        payload, rf"""\s*+\{{(?:{_JSON_STRING_PATTERN}|[^"']++)*+"""
    )
    return has_valid_strings & (count_elements("]") == 1) & (count_elements(",0]") == 2)

"""Column expressions for strings. Comparisons are sensitive to case, accents and whitespace."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_string(value: str) -> str:
    """Quote ``value`` as a Spark SQL string literal. Braces are escaped to prevent ``${...}`` variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def is_one_of(column: str, values: Iterable[str]) -> Column:
    """Check whether the column value is in ``values``. Unlike SQL ``IN``, this returns false for null."""
    return F.expr(f"({column} IN ({', '.join(map(sql_string, values))})) IS TRUE")


def is_not_blank(column: str) -> Column:
    """Check whether the column contains a non-space character. Return false for null."""
    return F.expr(f"(trim({column}) != '') IS TRUE")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regex. An extra trailing newline fails the match."""
    return text.rlike(rf"\A(?:{pattern})\z")


def name_key(column: str) -> Column:
    """Normalize a name to lowercase letters and digits for case- and punctuation-insensitive matching."""
    return F.regexp_replace(F.lower(column), r"[^\p{L}0-9]+", "")


def words(column: str) -> Column:
    """Tokenize text into distinct lowercase words, in order and excluding numbers. Return an empty array for null."""
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce(column, F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    return F.array_distinct(tokens)

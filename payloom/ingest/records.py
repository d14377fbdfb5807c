"""Type casting and rejection reasons for incoming records."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.erp import Erp
from payloom.functions.parsing import parse_typed_value
from payloom.schema import COMMON_FIELDS
from payloom.sources.inputs import LOAD_ID

# Malformed records can't be parsed into fields.
BAD_QUOTING = "bad_quoting"
WRONG_FIELD_COUNT = "wrong_field_count"
NOT_JSON_OBJECT = "no_json_object"
MALFORMED_REASONS = (BAD_QUOTING, WRONG_FIELD_COUNT, NOT_JSON_OBJECT)

# Invalid records parse, but their values fail validation. ``UNREADABLE_PREFIX`` is followed by the Silver column name.
MISSING_ID = "missing_id"
NO_KNOWN_VALUE = "no_known_value"
UNREADABLE_PREFIX = "unreadable:"


def with_load_id(accepted: DataFrame) -> DataFrame:
    """Add a new ``load_id`` to a batch's rows, so incremental jobs can identify them even after compaction."""
    return accepted.withColumn(LOAD_ID, F.xxhash64(F.lit(uuid4().hex)))


def cast_and_validate(
    records: DataFrame, erp: Erp, rejection_reason: Column
) -> DataFrame:
    """Cast the source system's string columns to their Bronze types and add the rejection ``reason``.

    ``reason`` is ``rejection_reason`` if non-null, otherwise the first cast failure. It is null for accepted rows.
    """
    fields_to_cast = {
        column: field
        for column, field in zip(erp.common_columns, COMMON_FIELDS)
        if field.type != "string"
    }
    typed = records.withColumns(
        {
            f"_{name}": parse_typed_value(F.col(name), field.type)
            for name, field in fields_to_cast.items()
        }
    )
    cast_errors = (
        F.when(
            F.expr(f"{name} IS NOT NULL AND _{name} IS NULL"),
            UNREADABLE_PREFIX + field.name,
        )
        for name, field in fields_to_cast.items()
    )
    # The explode blocks predicate pushdown. A pushed-down filter on the reason would repeat the parsing per field.
    validated = typed.withColumn(
        "reason", F.explode(F.array(F.coalesce(rejection_reason, *cast_errors)))
    )
    return validated.selectExpr(
        *(
            f"_{name} AS {name}" if name in fields_to_cast else name
            for name in records.columns
        ),
        "reason",
    )

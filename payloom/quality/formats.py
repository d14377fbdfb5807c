"""Text validation reports: string lengths, code formats and character encoding."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.erp import (
    BAAN,
    NEW_BAAN_COST_CENTER_PATTERN,
    OLD_BAAN_COST_CENTER_PATTERN,
    WORKDAY,
)
from payloom.functions.text import is_full_match
from payloom.operators.frames import union_all
from payloom.per_source import is_from_source
from payloom.schema import TEXT_FIELDS
from payloom.silver.rules import TRACEABLE, read_silver

# The documented formats of identifiers and codes. SAP and Oracle have none.
CODE_FORMATS = {
    BAAN: {
        "invoice_id": "BAN-[0-9]{3,}",
        "vendor_id": "BV-[0-9]{3,}",
        "gl_account": "GL-[0-9]{3}",
        "cost_center": f"{OLD_BAAN_COST_CENTER_PATTERN}|{NEW_BAAN_COST_CENTER_PATTERN}",
    },
    WORKDAY: {
        "invoice_id": "WD-[0-9]{3,}",
        "invoice_number": "WD-AP-[0-9]{5,}",
        "vendor_id": "WS-[0-9]{3,}",
        "po_number": "WPO-[0-9]{4,}",
        "gl_account": "LA-[0-9]{4}",
        "cost_center": "WCC-[0-9A-Z]{4}",
    },
}

# Encoding error patterns, most severe first: the replacement character, UTF-8 decoded as Latin-1,
# and decomposed accents (combining marks).
ENCODING_ERROR_PATTERNS = {
    "REPLACED": r"\x{FFFD}",
    "DOUBLE_ENCODED": r"[\xC2\xC3][\x80-\xBF]",
    "DECOMPOSED": r"[\x{0300}-\x{036F}]",
}


def check_text_lengths(silver: DataFrame) -> DataFrame:
    """Return each text column's maximum length and count of values over its character limit, by source system."""
    metric_structs = ", ".join(
        f"""struct('{field.name}' AS column_name, {field.max_length} AS length_limit,
                   max(length({field.name})) AS max_length,
                   count_if(length({field.name}) > {field.max_length}) AS too_long)"""
        for field in TEXT_FIELDS
    )
    length_metrics = silver.groupBy("source_system").agg(
        F.expr(f"array({metric_structs})").alias("cells")
    )
    return length_metrics.selectExpr("source_system", "inline(cells)")


def check_code_formats(silver: DataFrame) -> DataFrame:
    """Count checked and invalid values for each documented format, with the minimum invalid value as an example."""

    def build_metric_struct(column: str, pattern: str) -> Column:
        invalid_value = F.when(~is_full_match(F.col(column), pattern), F.col(column))
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count(column).alias("checked"),
            F.count(invalid_value).alias("violations"),
            F.min(invalid_value).alias("example"),
        )

    return union_all(
        silver.filter(is_from_source(erp))
        .agg(
            F.array(
                *(
                    build_metric_struct(column, pattern)
                    for column, pattern in formats.items()
                )
            ).alias("cells")
        )
        .selectExpr(f"'{erp.name}' AS source_system", "inline(cells)")
        for erp, formats in CODE_FORMATS.items()
    )


def check_name_encodings(silver: DataFrame) -> DataFrame:
    """Label each non-ASCII vendor name with its encoding error, or ``SOUND`` if none is detected."""
    name = F.col("vendor_name")
    encoding_errors = (
        F.when(name.rlike(pattern), finding)
        for finding, pattern in ENCODING_ERROR_PATTERNS.items()
    )
    keys = ["source_system", "vendor_id", "vendor_name"]
    return (
        silver.filter(name.rlike(r"[^\x00-\x7F]"))
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .select(
            *keys,
            F.coalesce(*encoding_errors, F.lit("SOUND")).alias("finding"),
            "row_count",
        )
    )


def dq_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report text lengths using the traceable Silver definition, where unmapped statuses keep their original length."""
    return check_text_lengths(read_silver(spark, data_dir, definition=TRACEABLE))


def dq_code_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate Baan and Workday identifiers and codes against their documented formats."""
    return check_code_formats(read_silver(spark, data_dir, list(CODE_FORMATS)))


def vendor_name_encoding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether accented vendor names in Silver are correctly encoded as UTF-8."""
    return check_name_encodings(read_silver(spark, data_dir))

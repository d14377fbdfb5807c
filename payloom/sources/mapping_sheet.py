"""Reader for the source-to-target mapping spreadsheet that analysts maintain and export as CSV."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.sources.schemas import to_ddl

# Columns are matched by position. The header row is ignored.
_COLUMNS = (
    "system",
    "source",
    "source_type",
    "target",
    "target_type",
    "required",
    "transform",
    "notes",
    "status",
)

_EMPTY_CELL = "\N{EM DASH}"
_VALUE_MAPPING_PATTERN = "([^,\N{RIGHTWARDS ARROW}]+)\N{RIGHTWARDS ARROW}([^,.]+)"


def read_mapping_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Parse the mapping sheet into the ``field_mappings`` schema. A malformed row fails the job.

    The source system is the first word of its cell, so ``Baan IV`` becomes ``BAAN``. An em dash as the target
    drops the column. For ``Map values`` transforms, the notes list pairs of raw and Silver values, each
    joined by an arrow.
    """
    sheet_df = spark.read.csv(
        path,
        to_ddl(dict.fromkeys(_COLUMNS, "string")),
        header=True,
        escape='"',
        multiLine=True,
        mode="FAILFAST",
    )

    def clean_cell(name: str) -> Column:
        return F.nullif(F.trim(name), F.lit(_EMPTY_CELL))

    def extract_values(group: int) -> Column:
        return F.regexp_extract_all("notes", F.lit(_VALUE_MAPPING_PATTERN), group)

    value_pairs = F.zip_with(
        extract_values(1),
        extract_values(2),
        lambda raw, silver: F.struct(
            F.trim(raw).alias("raw_value"), F.trim(silver).alias("silver_value")
        ),
    )
    return sheet_df.select(
        F.upper(F.substring_index(clean_cell("system"), " ", 1)).alias("source_system"),
        F.lower(clean_cell("source")).alias("source_column"),
        F.lower(clean_cell("target")).alias("target_column"),
        clean_cell("target_type").alias("target_type"),
        F.lower(clean_cell("required")).eqNullSafe("yes").alias("is_required"),
        F.when(F.lower(clean_cell("transform")) == "map values", value_pairs).alias(
            "value_map"
        ),
    )

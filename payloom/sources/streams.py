"""Streaming readers for the input tables. They process existing files on first start, then new files as they arrive."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from payloom.sources.inputs import Inputs
from payloom.sources.parquet import select_declared_columns, build_sentinel_schema
from payloom.sources.schemas import resolve_column_names
from payloom.storage.files import is_file

# Cap the micro-batch size to limit the work lost if a query stops while processing a large backlog.
_BYTES_PER_BATCH = 256 * 1024**3


def file_stream(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader for new files of any age. By default Spark skips files a week older than the newest."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)


class StreamInputs(Inputs):
    """Reader that streams a directory's input tables in place, with at most ``files_per_batch`` files per micro-batch."""

    def __init__(
        self, spark: SparkSession, location: str, files_per_batch: int | None = None
    ):
        super().__init__(spark, location)
        self.files_per_batch = files_per_batch

    def as_stored(self, name: str) -> DataFrame:
        """Validate the schema of any existing files, then return the table's ``stream``."""
        try:
            resolve_column_names(name, dict(super().as_stored(name).dtypes))
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        return self.stream(name)

    def stream(self, name: str) -> DataFrame:
        """Stream the table's declared columns, resolving aliases. A file missing a column fails the query."""
        # Spark can only stream a single file through a glob pattern.
        path = (
            f"{self.location}/{{{name}.parquet}}"
            if is_file(self.spark, self.address(name))
            else self.address(name)
        )
        return select_declared_columns(
            file_stream(
                self.spark, build_sentinel_schema(name), self.files_per_batch
            ).parquet(path),
            name,
        )

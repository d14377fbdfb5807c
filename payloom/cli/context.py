"""Execution context for CLI commands."""

from argparse import Namespace
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from payloom.functions.dates import to_naive_utc
from payloom.gold.publish import GOLD_TABLE
from payloom.gold.rates import RateCalendar
from payloom.ingest.bronze import ExtendedInputs
from payloom.silver.rules import STANDARD, Definition
from payloom.sources.inputs import CatalogInputs, Inputs
from payloom.sources.streams import StreamInputs
from payloom.storage.table import Table, Warehouse


@dataclass(frozen=True)
class Context:
    """A SparkSession and parsed CLI arguments, with accessors for the tables they refer to."""

    spark: SparkSession
    args: Namespace

    @property
    def inputs(self) -> ExtendedInputs:
        """The tables in the input directory or schema, plus any Bronze data ingested into the warehouse."""
        inputs_cls = CatalogInputs if self.args.input_in_catalog else Inputs
        return ExtendedInputs(inputs_cls(self.spark, self.args.input), self.warehouse)

    @property
    def streams(self) -> StreamInputs:
        """The tables in the input directory as streaming sources."""
        return StreamInputs(self.spark, self.args.input, self.args.files_per_batch)

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse that holds all output tables."""
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def moment(self) -> datetime:
        """The as-of timestamp for reports. Defaults to the current time."""
        return to_naive_utc(self.args.at or datetime.now(timezone.utc))

    def table(self, name: str) -> Table:
        """Return a warehouse table by name."""
        return self.warehouse.table(name)

    def history(self) -> DataFrame:
        """Read the Bronze history."""
        return self.inputs.history()

    def rates(self) -> RateCalendar:
        """Read the exchange rates."""
        return RateCalendar(self.inputs.table("fx_rates"))

    def silver(self, definition: Definition = STANDARD) -> DataFrame:
        """Read the stored Silver table for the given definition."""
        return self.table(definition.table).read()

    def gold(self) -> DataFrame:
        """Read the stored Gold table."""
        return self.table(GOLD_TABLE).read()

"""Full refresh of the Gold table."""

import logging
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from payloom.errors import VerificationError
from payloom.gold.enrich import Lookups, build_gold
from payloom.schema import SILVER_COLUMNS
from payloom.session import run_concurrently
from payloom.silver.publish import publish_silver
from payloom.sources.inputs import Inputs
from payloom.storage.table import Progress, Table

log = logging.getLogger(__name__)

GOLD_TABLE = "gold_ap_invoices"

# Flag set in Gold's progress metadata by jobs that modify rows without updating the refresh log's metrics.
NEEDS_RECOUNT = "needs_recount"

# Maximum allowed lag between the sources and Gold.
GOLD_LAG = timedelta(hours=2)


class Coverage(NamedTuple):
    """Gold's total row count and the counts of rows with unresolved lookups."""

    rows: int
    without_rate: int
    without_account: int

    @classmethod
    def of(cls, gold: DataFrame) -> "Coverage":
        """Compute the coverage counts for ``gold``."""
        counts = gold.selectExpr(
            "count(*)", "count_if(usd_rate IS NULL)", "count_if(account_code IS NULL)"
        )
        return cls(*counts.first())


def publish_gold(
    silver: DataFrame, lookups: Lookups, target: Table, progress: Progress | None = None
) -> Coverage:
    """Create or replace the Gold table from stored Silver rows, and return its lookup coverage.

    A duplicate key in a lookup table would fan out the join and duplicate invoices. The existing table is
    therefore replaced only if the new row count matches Silver's; otherwise ``VerificationError`` is raised.
    """

    def verify_row_count(written: DataFrame) -> Coverage:
        coverage, expected_count = run_concurrently(
            target.spark, lambda: Coverage.of(written), silver.count
        )
        if coverage.rows != expected_count:
            raise VerificationError(
                f"Gold would have {coverage.rows} rows, but Silver has {expected_count}"
            )
        return coverage

    gold = build_gold(silver.selectExpr(*SILVER_COLUMNS), lookups)
    coverage = target.replace(
        gold, partition_by="source_system", progress=progress, verify=verify_row_count
    )
    log.info("Gold has %d rows; %d lack a rate and %d lack an account", *coverage)
    return coverage


def gold_ap_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold invoice table from the stored Silver table and return it."""
    inputs = Inputs(spark, data_dir)
    target = Table.scratch(spark)
    silver, lookups = run_concurrently(
        spark,
        lambda: publish_silver(inputs, Table.scratch(spark)),
        lambda: Lookups.read(inputs),
    )
    publish_gold(silver, lookups, target)
    return target.read()

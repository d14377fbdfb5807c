"""End-to-end pipeline: ingest new deliveries, rebuild and validate Silver, and publish Gold."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.erp import BAAN, ERPS, ORACLE, SAP, WORKDAY, Erp
from payloom.functions.money import total
from payloom.gold.enrich import Lookups
from payloom.gold.publish import GOLD_TABLE, publish_gold
from payloom.ingest.baan import ingest_lines
from payloom.ingest.bronze import ExtendedInputs
from payloom.ingest.hourly import (
    WORKDAY_SIGN_OFF,
    ingest_oracle,
    ingest_workday,
    is_signed_off,
)
from payloom.ingest.sap import ingest_changes
from payloom.operators.frames import union_all
from payloom.per_source import create_sources_df
from payloom.quality.suites import REFRESH_SUITE, run_suite
from payloom.schema import UNKNOWN
from payloom.session import run_concurrently, map_concurrently
from payloom.silver.rules import STANDARD, build_silver
from payloom.sources.inputs import Inputs
from payloom.sources.streams import StreamInputs
from payloom.storage.table import Table, Warehouse

log = logging.getLogger(__name__)


class LandingRun:
    """A single pipeline run from the landing tables to Gold.

    Each stage records the run ID in its table's progress metadata. Rerunning with the same ID skips completed
    stages, while a new ID processes any data that has landed since. Failed quality checks are stored but don't
    block publishing Gold.

    Args:
        inputs: the read-only directory containing the Bronze, landing and lookup tables.
        warehouse: the destination for newly ingested Bronze rows and all outputs.
        run_id: an identifier for this run, such as its date.
        signed_off_at: when Workday data sharing was signed off. If unset, Workday ingestion is deferred.
        cleared: the source systems to ingest and include in Silver.
    """

    def __init__(
        self,
        inputs: Inputs,
        warehouse: Warehouse,
        run_id: str,
        signed_off_at: datetime | None = None,
        cleared: Sequence[Erp] = ERPS,
    ):
        self._spark = inputs.spark
        self._inputs = ExtendedInputs(inputs, warehouse)
        self._landing = StreamInputs(inputs.spark, inputs.location)
        self._warehouse = warehouse
        self._silver = warehouse.table(STANDARD.table)
        self._gold = warehouse.table(GOLD_TABLE)
        self._stamp = {"run_id": run_id}
        self._signed_off_at = signed_off_at
        self._cleared = cleared

    def run(self) -> DataFrame:
        """Run the pending stages layer by layer and return a summary per source system."""
        map_concurrently(self._spark, self._ingest, self._cleared)
        history = self._inputs.history(self._cleared)
        self._build_silver(history)
        run_concurrently(self._spark, self._check_silver, self._build_gold)
        return self._summary(history)

    def _is_due(self, table: Table) -> bool:
        is_due = table.progress().get("run_id") != self._stamp["run_id"]
        log.info("%s %s", "writing" if is_due else "skipping finished", table.path)
        return is_due

    def _ingest(self, erp: Erp) -> None:
        bronze = self._warehouse.table(erp.table)
        if (
            erp is WORKDAY and not is_signed_off(self._signed_off_at)
        ) or not self._is_due(bronze):
            return
        if erp is SAP:
            ingest_changes(self._landing.table("sap_change_feed"), bronze)
        elif erp is BAAN:
            ingest_lines(
                self._landing.table("baan_extract_lines"),
                *self._inputs.ingest_targets(erp),
            )
        elif erp is ORACLE:
            ingest_oracle(
                self._landing.table("hourly_batch_records"),
                *self._inputs.ingest_targets(erp),
            )
        else:
            records = self._landing.table("hourly_batch_records")
            ingest_workday(
                records, *self._inputs.ingest_targets(erp), self._signed_off_at
            )
        if bronze.exists():
            bronze.note_progress(self._stamp)

    def _build_silver(self, history: DataFrame) -> None:
        if self._is_due(self._silver):
            silver_df = build_silver(history, keys_first=True)
            self._silver.replace(
                silver_df, partition_by="source_system", progress=self._stamp
            )

    def _check_silver(self) -> None:
        if self._is_due(REFRESH_SUITE.verdicts(self._warehouse)):
            run_suite(REFRESH_SUITE, self._silver.read(), self._warehouse, self._stamp)

    def _build_gold(self) -> None:
        if self._is_due(self._gold):
            publish_gold(
                self._silver.read(), Lookups.read(self._inputs), self._gold, self._stamp
            )

    def _summary(self, history: DataFrame) -> DataFrame:
        """Union the metric flags from each table and aggregate them by source system in a single pass."""
        flag_dfs = [
            create_sources_df(self._spark).withColumn("rejected", F.lit(False)),
            history.selectExpr("source_system", "true AS input_rows"),
            self._silver.read().selectExpr(
                "source_system",
                "true AS silver_rows",
                f"approval_status = '{UNKNOWN}' AS unknown_status_rows",
            ),
            self._gold.read().selectExpr(
                "source_system", "is_high_value AS high_value_rows", "amount_usd"
            ),
        ]
        for erp in ERPS:
            if (quarantine := self._inputs.quarantine(erp)).exists():
                flag_dfs.append(
                    quarantine.read().selectExpr(
                        f"'{erp.name}' AS source_system", "true AS rejected"
                    )
                )
        flag_columns = (
            "rejected",
            "input_rows",
            "silver_rows",
            "unknown_status_rows",
            "high_value_rows",
        )
        return (
            union_all(flag_dfs, fill_missing=True)
            .groupBy("source_system")
            .agg(
                *(F.count_if(name).alias(name) for name in flag_columns),
                total("amount_usd").alias("total_usd"),
            )
        )


def landing_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load from the landing tables to Gold and return its summary."""
    return LandingRun(
        Inputs(spark, data_dir), Warehouse.scratch(spark), "first", WORKDAY_SIGN_OFF
    ).run()

"""Silver-to-Gold enrichment. Lookup joins never add or drop rows; unresolved values are left null."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.erp import BAAN
from payloom.errors import VerificationError
from payloom.gold.rates import RateCalendar
from payloom.operators.frames import row_hash, union_all
from payloom.operators.joins import join_per_key
from payloom.session import run_concurrently
from payloom.silver.rules import build_silver
from payloom.silver.terms import standard_terms
from payloom.sources.inputs import Inputs

GOLD_COLUMNS = (
    "standard_terms",
    "usd_rate",
    "amount_usd",
    "is_high_value",
    "account_code",
    "account_name",
    "unified_cost_center",
)


@dataclass(frozen=True)
class Lookups:
    """Lookup tables used to enrich Silver into Gold, maintained by Treasury and Accounting."""

    rates: RateCalendar
    account_map: DataFrame
    chart: DataFrame
    cost_center_map: DataFrame

    @classmethod
    def read(cls, inputs: Inputs) -> "Lookups":
        """Read the lookup tables from ``inputs``."""
        rates, tables = run_concurrently(
            inputs.spark,
            lambda: RateCalendar(inputs.table("fx_rates")),
            lambda: inputs.tables(
                "gl_account_map", "chart_of_accounts", "cost_center_map"
            ),
        )
        return cls(rates, *tables)

    @cached_property
    def fingerprint(self) -> str:
        """A sum of row hashes that changes when a row in any of the four tables is inserted, updated or deleted."""
        tables = (
            self.rates.fx_rates,
            self.account_map,
            self.chart,
            self.cost_center_map,
        )
        hashes = union_all(
            df.select(row_hash(df.columns, seed).alias("hash"))
            for seed, df in enumerate(tables)
        )
        return str(hashes.selectExpr("sum(CAST(hash AS DECIMAL(20)))").first()[0])

    def verify(self) -> None:
        """Raise ``VerificationError`` if a lookup table has duplicate join keys, which would fan out invoice rows."""
        key_dfs = (
            self.rates.fx_rates.select("currency_code", "rate_date"),
            self.account_map.select("source_system", "gl_account"),
            self.chart.select("account_code"),
            self.cost_center_map.select("old_cost_center"),
        )
        json_keys_df = union_all(
            df.select(F.to_json(F.struct("*")).alias("key")) for df in key_dfs
        )
        if duplicate := json_keys_df.groupBy("key").count().filter("count > 1").first():
            raise VerificationError(
                f"a lookup table has {duplicate['count']} rows for {duplicate.key}"
            )


def with_account_code(invoices: DataFrame, account_map: DataFrame) -> DataFrame:
    """Add the unified ``account_code`` mapped from the source system's GL account."""
    return join_per_key(invoices, account_map, ["source_system", "gl_account"], "left")


def with_account(
    invoices: DataFrame, account_map: DataFrame, chart_of_accounts: DataFrame
) -> DataFrame:
    """Add the unified ``account_code`` and its ``account_name`` from the chart of accounts."""
    account_names = chart_of_accounts.select("account_code", "account_name")
    return join_per_key(
        with_account_code(invoices, account_map),
        account_names,
        ["account_code"],
        "left",
    )


def with_unified_cost_center(
    invoices: DataFrame, cost_center_map: DataFrame
) -> DataFrame:
    """Add ``unified_cost_center`` by mapping legacy Baan codes to new ones, falling back to ``cost_center``."""
    baan_mapping = cost_center_map.selectExpr(
        f"'{BAAN.name}' AS source_system",
        "old_cost_center AS cost_center",
        "new_cost_center",
    )
    return (
        join_per_key(invoices, baan_mapping, ["source_system", "cost_center"], "left")
        .withColumn("unified_cost_center", F.coalesce("new_cost_center", "cost_center"))
        .drop("new_cost_center")
    )


def build_gold(silver: DataFrame, lookups: Lookups) -> DataFrame:
    """Append the Gold columns to ``silver``, keeping all its rows and columns. Small lookups require no shuffle."""
    gold = lookups.rates.convert(silver.withColumn("standard_terms", standard_terms()))
    gold = with_account(gold, lookups.account_map, lookups.chart)
    gold = with_unified_cost_center(gold, lookups.cost_center_map)
    return gold.selectExpr(*silver.columns, *GOLD_COLUMNS)


def read_history_and_lookups(inputs: Inputs) -> tuple[DataFrame, Lookups]:
    """Read the Bronze history and the lookup tables concurrently."""
    history, lookups = run_concurrently(
        inputs.spark, inputs.history, lambda: Lookups.read(inputs)
    )
    return history, lookups


def read_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold from the tables in ``data_dir`` without materializing it, so reports benefit from column pruning."""
    history, lookups = read_history_and_lookups(Inputs(spark, data_dir))
    return build_gold(build_silver(history), lookups)

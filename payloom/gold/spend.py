"""Spend reports in USD. All statuses, credit memos and duplicate rows are included."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.functions.dates import truncate_to_month
from payloom.functions.money import total
from payloom.gold.enrich import (
    with_account,
    with_account_code,
    with_unified_cost_center,
)
from payloom.gold.rates import read_silver_with_usd
from payloom.operators.graphs import find_ancestors
from payloom.per_source import source_bitmask
from payloom.schema import APPROVED
from payloom.session import run_concurrently
from payloom.sources.inputs import Inputs


def spend_by_account(gold: DataFrame) -> DataFrame:
    """Aggregate monthly spend per unified account across all ledgers, including null months and accounts."""
    return gold.groupBy(
        truncate_to_month("invoice_date").alias("invoice_month"),
        "account_code",
        "account_name",
    ).agg(
        F.count("*").alias("invoice_count"),
        F.bit_count(source_bitmask()).cast("bigint").alias("source_count"),
        F.count_if(F.isnull("amount_usd")).alias("unconverted_count"),
        total("amount_usd").alias("total_usd"),
        total(F.when(F.col("approval_status") == APPROVED, F.col("amount_usd"))).alias(
            "approved_usd"
        ),
    )


def spend_by_cost_center(gold: DataFrame) -> DataFrame:
    """Aggregate monthly and year-to-date spend of dated invoices, merging Baan's old and new cost centres."""
    cost_center_keys = ["source_system", "unified_cost_center"]
    ytd_window = Window.partitionBy(*cost_center_keys, F.year("invoice_month")).orderBy(
        "invoice_month"
    )
    return (
        gold.filter("invoice_date IS NOT NULL")
        .groupBy(
            *cost_center_keys, truncate_to_month("invoice_date").alias("invoice_month")
        )
        .agg(
            F.count("*").alias("invoice_count"),
            F.expr("count_if(unified_cost_center != cost_center)").alias(
                "remapped_count"
            ),
            total("amount_usd").alias("total_usd"),
        )
        .withColumn("year_to_date_usd", F.sum("total_usd").over(ytd_window))
    )


def currency_rollup(gold: DataFrame) -> DataFrame:
    """Roll up payables by currency and source system (``DETAIL``), by currency (``CURRENCY``) and overall (``TOTAL``).

    The ``TOTAL`` row has a null ``total_amount``, since it spans currencies. It is returned even for empty input.
    """
    group_keys = ["currency_code", "source_system"]
    details = gold.groupBy(*group_keys).agg(
        F.count("*").alias("invoices"),
        F.count_if(F.isnull("usd_rate")).alias("without_rate"),
        total("invoice_amount").alias("amount"),
        total("amount_usd").alias("usd"),
    )
    stacked_levels = details.selectExpr(
        """stack(3, 'DETAIL', currency_code, source_system, 'CURRENCY', currency_code, NULL, 'TOTAL', NULL, NULL)
           AS (rollup_level, currency_code, source_system)""",
        *details.columns[len(group_keys) :],
    )
    empty_total = gold.sparkSession.sql(
        "SELECT 'TOTAL' AS rollup_level, 0L AS invoices, 0L AS without_rate"
    )
    return (
        stacked_levels.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("rollup_level", *group_keys)
        .agg(
            F.sum("invoices").alias("invoice_count"),
            F.sum("without_rate").alias("no_rate_count"),
            F.when(F.col("rollup_level") != "TOTAL", total("amount")).alias(
                "total_amount"
            ),
            total("usd").alias("total_usd"),
        )
    )


def top_vendors(gold: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top vendors by spend per source system and quarter, with their share of that quarter's spend.

    The quarterly total is an extra grouping set that ranks ahead of the vendors. Gold is therefore scanned
    once, and each task shuffles only its top rows for the ranking, regardless of vendor cardinality.
    """
    quarter_keys = ["source_system", "invoice_quarter"]
    rank_window = Window.partitionBy(*quarter_keys).orderBy(
        F.isnotnull("vendor_id"), F.desc("total_usd"), "vendor_id"
    )
    spend = F.col("total_usd").cast("double")
    return (
        gold.dropna(subset=["vendor_id", "invoice_date", "amount_usd"])
        .withColumn("invoice_quarter", F.trunc("invoice_date", "quarter"))
        .groupingSets(
            [[*quarter_keys, "vendor_id"], quarter_keys], *quarter_keys, "vendor_id"
        )
        .agg(
            F.count("*").alias("invoice_count"), total("amount_usd").alias("total_usd")
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n + 1)
        .withColumn(
            "spend_share", F.try_divide(spend, F.first(spend).over(rank_window))
        )
        .filter("position > 1")
        .selectExpr(
            *quarter_keys,
            "position - 1 AS vendor_rank",
            "vendor_id",
            "invoice_count",
            "total_usd",
            "spend_share",
        )
    )


def hierarchy_rollup(gold: DataFrame, chart: DataFrame) -> DataFrame:
    """Return each chart account's depth, direct spend, and total spend including its descendants.

    Invoices are pre-aggregated per account, so only those totals are joined to the hierarchy.
    """
    ancestors = find_ancestors(
        chart.selectExpr("account_code AS node", "parent_code AS parent")
    )
    direct_spend = gold.groupBy(F.col("account_code").alias("node")).agg(
        total("amount_usd").alias("usd"), F.count("*").alias("invoices")
    )
    rolled_up = (
        ancestors.unionByName(
            chart.selectExpr("account_code AS node", "account_code AS ancestor")
        )
        .join(direct_spend, "node", "left")
        .groupBy(F.col("ancestor").alias("account_code"))
        .agg(
            total(F.expr("IF(node = ancestor, usd, NULL)")).alias("own_usd"),
            total("usd").alias("total_usd"),
            F.expr("coalesce(sum(invoices), 0)").alias("invoice_count"),
        )
    )
    depths = ancestors.groupBy(F.col("node").alias("account_code")).agg(
        F.count("*").alias("depth")
    )
    return (
        chart.join(depths, "account_code", "left")
        .selectExpr(
            "account_code", "account_name", "CAST(coalesce(depth, 0) AS INT) AS depth"
        )
        .join(rolled_up, "account_code")
    )


def gold_spend_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend by unified account."""
    inputs = Inputs(spark, data_dir)
    invoices, account_lookups = run_concurrently(
        spark,
        lambda: read_silver_with_usd(spark, data_dir),
        lambda: inputs.tables("gl_account_map", "chart_of_accounts"),
    )
    return spend_by_account(with_account(invoices, *account_lookups))


def gold_spend_by_cost_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and year-to-date spend by unified cost centre."""
    cost_center_map = Inputs(spark, data_dir).table("cost_center_map")
    return spend_by_cost_center(
        with_unified_cost_center(read_silver_with_usd(spark, data_dir), cost_center_map)
    )


def gold_currency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payables by currency for Treasury, with subtotals and counts of unconverted invoices."""
    return currency_rollup(read_silver_with_usd(spark, data_dir))


def gold_top_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vendors by spend per source system and quarter."""
    return top_vendors(read_silver_with_usd(spark, data_dir))


def account_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend through a chart of accounts of any depth."""
    account_map, chart = Inputs(spark, data_dir).tables(
        "gl_account_map", "chart_of_accounts"
    )
    return hierarchy_rollup(
        with_account_code(read_silver_with_usd(spark, data_dir), account_map), chart
    )

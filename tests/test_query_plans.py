"""Query plan tests for the optimizations that matter at scale: minimal shuffles, pruning and predicate pushdown."""

import re

import pytest
from pyspark.sql import functions as F

from payloom.erp import ORACLE
from payloom.gold.enrich import read_gold
from payloom.gold.spend import gold_top_vendors
from payloom.models.accounts import suggest_accounts
from payloom.models.anomalies import compute_anomaly_scores
from payloom.operators.sampling import stratified_sample
from payloom.quality.values import dq_currency_codes
from payloom.silver.ledger import advance_ledger, get_unprocessed_rows
from payloom.silver.publish import silver_as_of, store_silver
from payloom.silver.rules import IS_BAAN, read_silver
from payloom.sources.inputs import Inputs
from payloom.storage.scratch import materialize
from payloom.vendors.suspects import find_amount_outliers
from tests.support import add_invoices


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def messy_gold(spark, messy_dir):
    return materialize(read_gold(spark, messy_dir))


def steps(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_silver_scans_each_table_once_and_deduplicates_baan_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(read_silver(spark, sample_dir))
    assert (steps(plan, "Scan parquet"), steps(plan, "Exchange")) == (4, 1)
    assert "row_number(), 1, Partial" in plan


def test_source_system_filter_prunes_scans_and_partitions(
    spark, sample_dir, messy_history, table, plan_of
):
    assert (
        steps(plan_of(read_silver(spark, sample_dir).filter(IS_BAAN)), "Scan parquet")
        == 1
    )
    assert re.search(
        r"PartitionFilters: .*= BAAN",
        plan_of(store_silver(messy_history, table).filter(IS_BAAN)),
    )


def test_as_of_filter_is_pushed_down_to_every_scan(spark, sample_dir, plan_of):
    assert plan_of(silver_as_of(spark, sample_dir)).count("LessThan(loaded_at") == 4


def test_report_prunes_unused_columns(spark, sample_dir, plan_of):
    assert "ReadSchema: struct<sap_currency:string>" in plan_of(
        dq_currency_codes(spark, sample_dir)
    )


def test_gold_adds_no_invoice_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(read_gold(spark, sample_dir))
    assert steps(plan, "BroadcastHashJoin") == 4
    assert re.findall(r"hashpartitioning\((\w+)", plan) == [
        "invoice_number",
        "currency_code",
    ]


def test_lookups_above_size_threshold_are_not_broadcast(
    spark, sample_dir, large_plans, plan_of
):
    assert steps(plan_of(read_gold(spark, sample_dir)), "SortMergeJoin") == 3


def test_vendor_ranking_reads_gold_once_and_limits_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(gold_top_vendors(spark, sample_dir))
    assert steps(plan, "Scan parquet") == 5
    assert "row_number(), 11, Partial" in plan


def test_incremental_refresh_reads_rows_only_from_new_files(spark, tmp_path):
    add_invoices(tmp_path, ORACLE, {"invoice_id": "old"})
    ledger = advance_ledger(Inputs(spark, tmp_path).arrivals([ORACLE]), None, None)
    (old_file,) = (tmp_path / f"{ORACLE.table}.parquet").iterdir()
    add_invoices(tmp_path, ORACLE, {"invoice_id": "new"})
    unprocessed_df = get_unprocessed_rows(
        Inputs(spark, tmp_path).arrivals([ORACLE]), ledger
    )
    old_file.write_text("no longer readable")
    assert [row.invoice_id for row in unprocessed_df.collect()] == ["new"]


@pytest.mark.parametrize(
    ("job", "passes", "shuffles"),
    [("anomalies", 1, 2), ("outliers", 1, 6), ("accounts", 1, 0), ("sample", 2, 4)],
)
def test_models_and_samples_do_not_recompute_input_for_hot_keys(
    spark, messy_gold, lookups, warehouse, large_plans, plan_of, job, passes, shuffles
):
    rows_evaluated = spark.sparkContext.accumulator(0)
    count_row_udf = F.udf(
        lambda: rows_evaluated.add(1) is None, "boolean"
    ).asNondeterministic()
    instrumented_df = messy_gold.filter(count_row_udf())
    result = {
        "anomalies": lambda: compute_anomaly_scores(instrumented_df),
        "outliers": lambda: find_amount_outliers(instrumented_df),
        "accounts": lambda: suggest_accounts(
            instrumented_df.drop("account_code"), lookups.account_map, warehouse
        ),
        "sample": lambda: stratified_sample(
            instrumented_df, ["source_system"], 50, seed=0
        ),
    }[job]()
    assert steps(plan_of(result), "Exchange") <= shuffles
    result.collect()
    assert 0 < rows_evaluated.value <= passes * messy_gold.count()

"""Suggest an invoice's unified account from its description, amount and vendor.

A fixed-size naive Bayes model handles the description and amount. Per-vendor account statistics grow with
the number of vendors, so they are stored in a table and joined to the invoices.
"""

import logging
from datetime import date
from uuid import uuid4

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.text import words
from payloom.gold.enrich import with_account_code
from payloom.operators.joins import join_per_key
from payloom.schema import VENDOR_KEYS
from payloom.silver.rules import read_silver
from payloom.sources.inputs import Inputs
from payloom.storage.scratch import materialize
from payloom.storage.table import Table, Warehouse

log = logging.getLogger(__name__)

TRAIN_CUTOFF_DATE = date(2025, 4, 1)

_NUM_HASH_FEATURES = 2**14
_SMOOTHING = 0.01

# Pseudo-count that smooths each vendor's account distribution toward the global distribution.
_PRIOR_INVOICES = 2.0


def train(labelled_df: DataFrame, model_table: Table) -> None:
    """Train on Silver rows with a ``known_account`` and save the model to ``model_table``.

    The table holds per-vendor account statistics. Its commit records the text model's path and the accounts, most
    frequent first, so all parts are updated atomically. The number of accounts is bounded by the account map.
    """
    account_counts = sorted(
        labelled_df.groupBy("known_account").count().collect(),
        key=lambda row: (-row[1], row[0]),
    )
    accounts = [account for account, _ in account_counts]
    row_count = sum(count for _, count in account_counts)
    label = (
        F.array_position(
            F.lit(accounts).cast("array<string>"), F.col("known_account")
        ).cast("int")
        - 1
    )
    train_df = labelled_df.withColumn("label", label)

    class_prior = F.lit([count / row_count for _, count in account_counts]).cast(
        "array<double>"
    )[F.col("label")]
    vendor_stats_df = (
        train_df.filter("vendor_id IS NOT NULL")
        .groupBy(*VENDOR_KEYS, "label", "known_account")
        .count()
        .groupBy(*VENDOR_KEYS)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("label", F.col("count") / class_prior))
            ).alias("lift"),
            F.expr("min(struct(-count, known_account)).known_account").alias(
                "usual_account"
            ),
        )
    )
    text_model_path = f"text_models/{uuid4().hex}"
    if accounts:
        NaiveBayes(smoothing=_SMOOTHING).fit(_with_features(train_df)).save(
            f"{model_table.path}/{text_model_path}"
        )
    model_table.replace(
        vendor_stats_df, progress={"accounts": accounts, "text_model": text_model_path}
    )


def predict(invoices: DataFrame, model_table: Table) -> DataFrame:
    """Add ``predicted_account`` and ``confidence`` using a saved model. The ledger code is not used as a feature.

    Also adds ``baseline_account``: the vendor's most frequent account, or the most frequent overall for an unseen
    vendor. A model trained on no rows predicts null.
    """
    metadata = model_table.progress()
    accounts = F.lit(metadata["accounts"]).cast("array<string>")
    df = join_per_key(invoices, model_table.read(), VENDOR_KEYS, "left")
    if metadata["accounts"]:
        text_model = NaiveBayesModel.load(
            f"{model_table.path}/{metadata['text_model']}"
        )
        df = text_model.transform(_with_features(df)).withColumn(
            "by_text", vector_to_array("probability")
        )
    else:
        df = df.withColumn("by_text", F.expr("CAST(NULL AS ARRAY<DOUBLE>)"))
    weights_sql = f"transform(by_text, (chance, label) -> chance * (coalesce(lift[label], 0) + {_PRIOR_INVOICES}))"
    return df.withColumn("weights", F.expr(weights_sql)).select(
        *invoices.columns,
        F.element_at(
            accounts, F.expr("int(array_position(weights, array_max(weights)))")
        ).alias("predicted_account"),
        F.expr(
            "coalesce(array_max(weights) / aggregate(weights, 0D, (a, b) -> a + b), 0)"
        ).alias("confidence"),
        F.coalesce("usual_account", F.get(accounts, 0)).alias("baseline_account"),
    )


def evaluate_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute model and baseline accuracy on rows with a known account."""
    return predictions.filter("known_account IS NOT NULL").selectExpr(
        "count(*) AS labelled_rows",
        "avg(int(predicted_account <=> known_account)) AS accuracy",
        "avg(int(baseline_account <=> known_account)) AS baseline_accuracy",
    )


def suggest_accounts(
    silver: DataFrame,
    account_map: DataFrame,
    warehouse: Warehouse,
    train_before: date = TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Train on the mapped invoices dated before ``train_before``, and suggest an account for all others.

    Stores the model, the suggestions and their held-out accuracy, and returns the suggestions.
    """
    model_table, suggestions_table, accuracy_table = (
        warehouse.table(name)
        for name in ("account_model", "account_suggestions", "account_accuracy")
    )
    output_cols = [
        "source_system",
        "invoice_id",
        "invoice_number",
        "invoice_date",
        "gl_account",
    ]
    input_df = materialize(
        silver.select(*output_cols, "vendor_id", "line_description", "invoice_amount")
    )
    invoices = with_account_code(input_df, account_map).withColumnRenamed(
        "account_code", "known_account"
    )
    is_training = (
        F.isnotnull("known_account") & (F.col("invoice_date") < train_before)
    ).eqNullSafe(True)
    train(invoices.filter(is_training), model_table)

    predictions = predict(invoices.filter(~is_training), model_table)
    suggestions_table.replace(
        predictions.select(
            *output_cols,
            "known_account",
            "predicted_account",
            "confidence",
            "baseline_account",
        )
    )
    accuracy_table.replace(evaluate_accuracy(suggestions_table.read()))
    log.info(
        "account suggestions on held-out invoices: %s",
        accuracy_table.read().first().asDict(),
    )
    return suggestions_table.read().drop("baseline_account")


def _with_features(invoices: DataFrame) -> DataFrame:
    amount_token = F.expr(
        "concat_ws(' ', 'amount', string(floor(log2(abs(invoice_amount)))))"
    )
    tokenized_df = invoices.withColumn(
        "tokens", F.array_append(words("line_description"), amount_token)
    )
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    ).transform(tokenized_df)


def account_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest accounts for recent invoices and for those with an unmapped ledger code."""
    account_map = Inputs(spark, data_dir).table("gl_account_map")
    return suggest_accounts(
        read_silver(spark, data_dir), account_map, Warehouse.scratch(spark)
    )

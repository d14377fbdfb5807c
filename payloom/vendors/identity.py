"""Vendor entity resolution. A vendor is an ID in one source system; a firm may have several IDs across systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.text import name_key
from payloom.operators.edit_distance import close_pairs
from payloom.operators.graphs import connected_components
from payloom.operators.windows import with_group_stats
from payloom.per_source import source_bitmask
from payloom.schema import VENDOR_KEYS
from payloom.silver.rules import read_silver
from payloom.storage.scratch import materialize


def build_vendor_directory(silver_df: DataFrame) -> DataFrame:
    """Return one row per vendor with its latest non-null name, breaking ties by the greatest name."""
    latest_name = F.expr(
        "max(IF(vendor_name IS NULL, NULL, struct(last_created, vendor_name))).vendor_name"
    )
    return (
        silver_df.filter("vendor_id IS NOT NULL")
        .groupBy(*VENDOR_KEYS, "vendor_name")
        .agg(
            F.max("created_at").alias("last_created"),
            F.count("*").alias("invoices"),
            F.min("invoice_date").alias("first_date"),
            F.max("invoice_date").alias("last_date"),
        )
        .groupBy(*VENDOR_KEYS)
        .agg(
            latest_name.alias("current_name"),
            F.count("vendor_name").alias("name_count"),
            F.sum("invoices").alias("invoice_count"),
            F.min("first_date").alias("first_invoice_date"),
            F.max("last_date").alias("last_invoice_date"),
        )
    )


def firms(silver_df: DataFrame) -> DataFrame:
    """Cluster vendors into firms by finding connected components over shared name keys.

    ``firm_id`` is the minimum ``system:vendor`` label in the component. Each vendor is linked only to the
    minimum label with the same name key, so one edge per vendor is enough to connect that group.
    """
    vendor_names_df = (
        silver_df.filter("vendor_id IS NOT NULL")
        .select(*VENDOR_KEYS, "vendor_name")
        .distinct()
    )
    name_keys_df = materialize(
        vendor_names_df.select(
            *VENDOR_KEYS,
            F.concat_ws(":", *VENDOR_KEYS).alias("node"),
            name_key("vendor_name").alias("key")
        )
    )
    edges_df = with_group_stats(
        name_keys_df.filter("key != ''").selectExpr("node AS a", "key"),
        ["key"],
        {"b": F.min("a")},
    )
    members_df = (
        name_keys_df.drop("key")
        .distinct()
        .join(connected_components(edges_df), "node", "left")
        .select(*VENDOR_KEYS, F.coalesce("component", "node").alias("firm_id"))
    )
    firm_stats_df = with_group_stats(
        members_df,
        ["firm_id"],
        {"firm_size": F.count("*"), "systems": source_bitmask()},
    )
    return firm_stats_df.selectExpr(
        *members_df.columns, "firm_size", "bigint(bit_count(systems)) AS source_count"
    )


def find_similar_names(silver_df: DataFrame, min_length: int = 8) -> DataFrame:
    """Return all name key pairs with edit distance 1 or 2. Short keys are excluded to avoid false positives."""
    name_keys_df = (
        silver_df.select("vendor_name")
        .distinct()
        .select(name_key("vendor_name").alias("text"))
    )
    pairs_df = close_pairs(name_keys_df.filter(F.length("text") >= min_length))
    return pairs_df.selectExpr("a AS name_key_a", "b AS name_key_b", "edit_distance")


def vendor_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vendor directory from the consolidated invoices, with each vendor's current name."""
    return build_vendor_directory(read_silver(spark, data_dir))


def vendor_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the vendors of the four source systems into firms, accounting for name changes and multiple IDs."""
    return firms(read_silver(spark, data_dir))


def vendor_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merge candidates by fuzzy matching vendor names that differ only by a typo or a missing accent."""
    return find_similar_names(read_silver(spark, data_dir))

"""Convert raw documents to token IDs for training.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input folder> <output path>

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns, including any extra ones, and every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.llm.bpe import Tokenizer, encode
from payloom.llm.corpus import read_table
from payloom.llm.decontamination import drop_contaminated
from payloom.llm.language_id import fit_profiles, filter_known_languages
from payloom.llm.near_duplicates import drop_near_duplicates
from payloom.llm.secret_scan import redact_secrets
from payloom.session import get_session
from payloom.storage.scratch import create_scratch_folder, short_lived_scratch


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language profiles on the labeled documents and drop documents that match no profile.

    Rows whose text is null or has no letters are dropped. Rows are not dropped for a null label or as duplicates.
    """
    return filter_known_languages(docs, fit_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (five-word shingles, Jaccard similarity >= 0.8).

    Exact duplicates are reduced to one row. Rows with a null ID or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item (up to 20% edited) or part of one. Rows with null text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in the text and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, ``token_ids`` and ``n_tokens`` per row. Null text yields no tokens."""
    encoded = docs.select(
        "doc_id", "lang", "source", encode("text", Tokenizer.load()).alias("token_ids")
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with short_lived_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into token ids for training."
    )
    parser.add_argument(
        "input", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenized documents")
    args = parser.parse_args()
    run(get_session("corpus pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()

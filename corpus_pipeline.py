"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input directory, and processes
the full output of the previous stage. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.bpe import round_trip
from smeltery.llm.corpus import materialize, apply_preserving_columns
from smeltery.llm.decontamination import drop_contaminated
from smeltery.llm.line_dedup import remove_repeated_lines
from smeltery.llm.minhash import drop_near_duplicates
from smeltery.llm.quality import drop_low_quality_documents
from smeltery.session import repartition_to_cores
from smeltery.sources.inputs import read_raw_input


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the length, repetition or per-language perplexity filters."""
    return drop_low_quality_documents(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each repeated line sequence and drop documents left empty."""
    deduplicated_df = apply_preserving_columns(docs, remove_repeated_lines).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    return deduplicated_df.where(F.col("n_chars") > 0)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_raw_input(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs and a hash of the decoded text. Null text yields no IDs."""
    return round_trip(docs).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_raw_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, repartition_to_cores(docs), sf_dir), name)
    return docs

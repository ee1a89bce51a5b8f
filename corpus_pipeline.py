"""Corpus pipeline: quality filtering, near-duplicate and substring deduplication, decontamination and tokenization.

Each stage consumes the output of the previous stage. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm.bpe import Tokenizer, decode_ids, encode_texts
from viewtide.llm.decontamination import drop_contaminated
from viewtide.llm.plans import TOKENIZER_FILE, corpus_table, trusted_documents
from viewtide.llm.quality_rules import fit_log_ratios, drop_low_quality
from viewtide.llm.simhash import drop_near_duplicates
from viewtide.llm.substrings import strip_duplicate_substrings
from viewtide.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or unlike those labelled high quality. Duplicates are kept."""
    return drop_low_quality(
        docs, fit_log_ratios(docs, trusted_documents(spark, sf_dir))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the row with the lowest ID in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of 35 or more words and recompute ``n_chars``. All rows are kept, even if left empty."""
    deduplicated_df = strip_duplicate_substrings(docs, min_words=35)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, token count and SHA-256 of the decoded text. Null text yields no tokens."""
    tokenizer = Tokenizer.load(TOKENIZER_FILE)
    return decode_ids(encode_texts(docs, tokenizer), tokenizer).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Plans that run the corpus operators on a dataset directory with production parameters.

The directory contains ``documents``, plus ``labels``, ``benchmark`` or ``pages`` for plans that need them. Large
outputs are returned as digests so that runs are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm.bpe import Tokenizer, decode_ids, encode_texts
from viewtide.llm.decontamination import find_contamination
from viewtide.llm.frames import word_array
from viewtide.llm.language_id import fit_language_model, identify_languages
from viewtide.llm.quality_classifier import (
    fit_insults,
    fit_quality_model,
    score_quality,
)
from viewtide.llm.quality_rules import fit_log_ratios, evaluate_quality
from viewtide.llm.sharding import assign_shards
from viewtide.llm.simhash import near_duplicate_groups
from viewtide.llm.substrings import deduplicate_substrings
from viewtide.llm.warc import page_id_of, read_archives, write_archives
from viewtide.sources.dataset import table_path
from viewtide.workspace import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"


def corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents that are labelled high quality and not labelled toxic."""
    return (
        corpus_table(spark, data_dir, "labels")
        .filter("quality = 1 and toxic is distinct from 1")
        .select("doc_id")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer = Tokenizer.load(TOKENIZER_FILE, tokenizer_dir)
    return decode_ids(
        encode_texts(corpus_table(spark, data_dir), tokenizer), tokenizer
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    groups = near_duplicate_groups(
        corpus_table(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, storing duplicates as revisit records, and read the records back."""
    archive_dir = create_scratch_folder(spark)
    write_archives(
        corpus_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    return read_archives(spark, archive_dir).select(
        page_id_of(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_id_of(F.col("refers_to")).alias("refers_to"),
    )


def weak_label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained only on heuristic votes, and flag toxic documents."""
    docs = corpus_table(spark, data_dir)
    insults = fit_insults(docs, corpus_table(spark, data_dir, "labels"))
    return score_quality(docs, fit_quality_model(docs), insults=insults)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and evaluate it against the documents labelled high quality."""
    docs = corpus_table(spark, data_dir)
    results = evaluate_quality(
        docs, fit_log_ratios(docs, trusted_documents(spark, data_dir))
    )
    return results.select(*results.drop("log_ratio").columns, "log_ratio")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word spans. Return each document's total and removed word counts and retained text digest."""
    retained_text = F.array_join(word_array(F.col("text")), " ")
    deduplicated = deduplicate_substrings(corpus_table(spark, data_dir), min_words=35)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(retained_text, 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and list the matching items and tiles."""
    return find_contamination(
        corpus_table(spark, data_dir), corpus_table(spark, data_dir, "benchmark")
    )


def even_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight byte-balanced shards. ``grown_shard`` is null, as a ninth would need a full repack."""
    return assign_shards(corpus_table(spark, data_dir), shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a fifth of the documents from training."""
    docs = corpus_table(spark, data_dir)
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )

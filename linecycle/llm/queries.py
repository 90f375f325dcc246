"""Queries that run each operator with production settings over its full input table in a corpus folder."""

import os
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, octet_length, size

from linecycle.llm.corpus import null_to_empty, read_table, word_count
from linecycle.llm.decontamination import flag_contaminated
from linecycle.llm.language import fit_language_model, identify_languages
from linecycle.llm.main_text import extract_main_text
from linecycle.llm.mixing import MixConfig, mix_sources
from linecycle.llm.near_duplicates import find_duplicate_clusters
from linecycle.llm.repetition import measure_repetition
from linecycle.llm.token_counts import count_tokens, load_verified_vocabulary
from linecycle.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from linecycle.llm.warc_files import normalise_archives, read_archives, read_index
from linecycle.llm.warc_records import list_captures, write_archives
from linecycle.sources.folders import resolve_output_folder, new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
# Placeholder: WARC records require a capture timestamp, but pages don't have one.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1)
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def default_mix_config() -> MixConfig:
    """Return the default mix: source weights cycling 3, 1, 2, a budget of 150% of the corpus and at most two epochs."""
    return MixConfig(
        weight=lit([3, 1, 2])[col("source_rank") % 3], budget=1.5, max_epochs=2
    )


def archived_pages(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    capture_time: datetime = UNKNOWN_CAPTURE_TIME,
) -> DataFrame:
    """Write the pages as indexed WARC files to the new folder ``<out>/archives`` and list their captures."""
    staging_path = new_scratch_path(spark)
    archive_path = f"{resolve_output_folder(spark, out)}/archives"
    write_archives(read_table(spark, source, "pages"), staging_path, capture_time)
    normalise_archives(spark, staging_path, archive_path)
    return list_captures(read_archives(read_index(spark, archive_path)))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training; null ids are never held out."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_table(spark, source, "documents").withColumn(
        "held_out", is_held_out
    )
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", size("spans").alias("n_spans")
    )


def document_repetition(spark: SparkSession, source: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes the repetition filter."""
    return measure_repetition(
        read_table(spark, source, "documents").select("doc_id", "text")
    ).drop("text")


def document_tokens(
    spark: SparkSession, source: str, tokenizer: str | os.PathLike | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document. The default tokenizer is loaded from ``$TOKENIZER_DIR``."""
    vocabulary = load_verified_vocabulary(
        tokenizer or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return count_tokens(read_table(spark, source, "documents"), vocabulary).select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def page_verdicts(
    spark: SparkSession, source: str, labelled_urls: DataFrame
) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to a model trained on (``url``, ``blocked``) rows."""
    classified = classify_urls(
        read_table(spark, source, "pages"), fit_url_model(labelled_urls), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words the default mix takes from each document."""
    document_sizes = read_table(spark, source, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    allocations = mix_sources(document_sizes, "size", default_mix_config()).accounts()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, and report the matched item and its coverage."""
    flagged = flag_contaminated(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "coverage")


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a cluster of exact and near-duplicates."""
    return find_duplicate_clusters(read_table(spark, source, "documents"))


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, source, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )

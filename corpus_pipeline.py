"""Build a training mix from raw documents: filter by language and quality, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output of
the previous stage. The first four only filter rows and preserve all columns, regardless of name. All stages accept
nulls, duplicate rows and texts of any length, and return empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from linecycle.llm.corpus import truncate_words, read_table, word_count
from linecycle.llm.decontamination import drop_contaminated
from linecycle.llm.language import fit_language_model, filter_by_language
from linecycle.llm.mixing import mix_sources
from linecycle.llm.near_duplicates import drop_near_duplicates
from linecycle.llm.queries import default_mix_config
from linecycle.llm.repetition import drop_repetitive
from linecycle.sources.folders import delete_materialized, materialize


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half of their text in one of the languages found in the ``lang`` column.

    Documents are classified by their text, even if their own label is null or wrong. Texts with no letters are
    dropped. If no document is labelled, all are dropped.
    """
    return filter_by_language(docs, fit_language_model(docs))


def without_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too repetitive or have fewer than ten words, including null and empty texts."""
    return drop_repetitive(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per cluster: the one with the smallest id (nulls last)."""
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document and epoch, with its slots in the mix, using the default mix config.

    Unsampled documents and those with no words are dropped. Each source's last document is truncated at the target.
    """
    sampled_df = mix_sources(docs, word_count("text"), default_mix_config()).readings()
    text = when(
        col("taken") < col("size"), truncate_words("text", col("taken"))
    ).otherwise(col("text"))
    return sampled_df.withColumn("text", text).withColumn(
        "n_chars", length("text").cast("long")
    )


STAGES = [
    ("language_id", in_known_language),
    ("quality_rules", without_repetitive),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("source_mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            delete_materialized(previous_docs)
    return docs

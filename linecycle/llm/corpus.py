"""Corpus table schemas and text column expressions shared across operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    regexp_count,
    sha2,
    split,
    substring,
    unhex,
)

from linecycle.functions.columns import ColumnOrName

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "benchmark": "item_id bigint, text string",
}

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def read_table(
    spark: SparkSession, corpus_dir: str | os.PathLike, name: str
) -> DataFrame:
    """Read ``<corpus_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{os.fspath(corpus_dir)}/{name}.parquet"
    )


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def fingerprint(text: ColumnOrName) -> Column:
    """Return a 16-byte content hash for use as a join key. Unlike an id, it is never null or ambiguous."""
    return unhex(substring(sha2(null_to_empty(text), 256), 1, 32))


def word_count(text: ColumnOrName) -> Column:
    """Count the words in the text."""
    return regexp_count(null_to_empty(text), lit(_WORD_PATTERN)).cast("long")


def truncate_words(text: ColumnOrName, max_words: Column) -> Column:
    """Truncate the text after ``max_words`` words, preserving the original whitespace."""
    return array_join(
        F.slice(
            split(null_to_empty(text), _WORD_END_PATTERN), 1, max_words.cast("int")
        ),
        "",
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name

"""Test helpers for generating synthetic text, reading a corpus directory without Spark and inspecting DataFrames."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def generate_words(
    seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate seeded random words to avoid accidental duplicate n-grams."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_records(corpus_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int | None, dict]:
    return {row[id_column]: row for row in df.toArrow().to_pylist()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

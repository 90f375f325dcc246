"""Detect documents that contain benchmark items, including items that were split, reordered or lightly edited.

1. A *seed* is the hash of an n-gram of ``min_match`` words. During the corpus scan, a fixed-size Bloom filter keeps
   only the seeds that may occur in the benchmark.
2. Joining these to the benchmark seeds yields candidate (text, item) pairs that share enough seeds. Common benchmark
   phrases, such as an instruction before every question, are assumed to match and are excluded from the join.
3. Greedy string tiling computes the item coverage of each candidate pair.

The first two steps produce no false negatives. Duplicate texts are tiled once, and the benchmark can be any size: a
more saturated filter only passes more false positives to the join.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from linecycle.functions.numbers import or_zero
from linecycle.llm.batches import Fields, computed, build_list_array
from linecycle.llm.corpus import fingerprint, unique_column_name
from linecycle.llm.tiling import greedy_string_tiling
from linecycle.llm.words import RollingHash, Words, sliding_windows
from linecycle.operators.joins import anti_join, lookup
from linecycle.sources.folders import delete_materialized, materialize

# The filter takes 8 MB. A seed's low bits select a 64-bit block, and the six bits at each shift select a bit in it.
_BLOOM_FILTER_SIZE = 2**20
_BLOOM_HASH_SHIFTS = (32, 40, 48)
# Seeds found in more items than this are treated as common phrases. Affects performance only, never the result.
_MAX_ITEMS_PER_SEED = 16
_TILES_TYPE = "array<struct<item_word: bigint, text_word: bigint, n_words: bigint>>"


@dataclass(frozen=True)
class OverlapConfig:
    """A text matches an item if shared spans of at least ``min_match`` words cover ``min_coverage`` of the item.

    Words are lowercased and reduced to letters and digits before comparison; words left empty are skipped. Items
    that are null or shorter than ``min_match`` words never match.
    """

    min_match: int = 4
    min_coverage: float = 0.5

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "a match needs at least one word, and the coverage must be above 0 and at most 1"
            )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    text: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and match details, given a benchmark with ``item_id`` and ``text`` columns.

    ``n_items`` is the number of distinct item texts matched. ``item_id``, ``coverage`` and ``tiles`` describe the
    match with the highest coverage, with ties broken by smallest id, and are null for clean rows. Null and empty
    texts are never flagged, and an empty benchmark flags nothing.
    """
    key_col = unique_column_name(documents, "key")
    summary_col = unique_column_name(documents, "found")
    best_match = F.min(
        struct(-col("coverage"), isnull("item_id"), "item_id", "coverage", "tiles")
    )
    match_summary = struct(count("*").alias("n_items"), best_match.alias("best")).alias(
        summary_col
    )
    summaries = (
        _find_benchmark_matches(documents, benchmark, overlap, text)
        .groupBy(col("key").alias(key_col))
        .agg(match_summary)
    )
    output_columns = {
        "contaminated": col(summary_col).isNotNull(),
        "n_items": or_zero(col(summary_col)["n_items"]),
        **{
            name: col(summary_col)["best"][name]
            for name in ("item_id", "coverage", "tiles")
        },
    }
    return (
        lookup(documents.withColumn(key_col, fingerprint(text)), summaries, key_col)
        .withColumns(output_columns)
        .drop(key_col, summary_col)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    text: str = "text",
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving the input schema."""
    key_col = unique_column_name(documents, "key")
    contaminated_keys = _find_benchmark_matches(
        documents, benchmark, overlap, text
    ).select(col("key").alias(key_col))
    return anti_join(
        documents.withColumn(key_col, fingerprint(text)), contaminated_keys, key_col
    ).drop(key_col)


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig, text: str
) -> DataFrame:
    """Return ``key`` (the text fingerprint), ``item_id``, ``coverage`` and ``tiles`` for each distinct match."""
    items = benchmark.groupBy(col("text").alias("item")).agg(
        F.min("item_id").alias("item_id")
    )
    items = materialize(
        items.withColumns(
            {"item_key": fingerprint("item"), **_seed_columns("item", overlap, None)}
        )
    )
    item_seeds = materialize(_select_seed_ngrams(items, overlap))

    seeds = array_distinct(
        _seed_columns(text, overlap, _build_bloom_filter(item_seeds))["seeds"]
    )
    # Use explode rather than a plain filter so Spark does not compute the seeds twice, for the filter and the output.
    text_seeds = documents.select(
        col(text).alias("text"), explode(array(seeds)).alias("seeds")
    )
    candidates = text_seeds.filter(size("seeds") > 0).withColumn(
        "key", fingerprint("text")
    )
    candidates = materialize(candidates.dropDuplicates(["key"]))

    shared_seeds = lookup(
        candidates.select("key", explode("seeds").alias("seed")),
        item_seeds,
        "seed",
        "inner",
    )
    pairs = shared_seeds.groupBy("key", "item_key", "n_words", "granted").agg(
        F.sum("reach").alias("reach")
    )
    pairs = pairs.filter(
        (col("reach") + col("granted")) / col("n_words") >= overlap.min_coverage
    )
    pairs = lookup(
        pairs, items.select("item_key", "item_id", "item"), "item_key", "inner"
    )
    pairs = lookup(pairs, candidates.select("key", "text"), "key", "inner")

    tile_columns = computed(
        partial(_compute_tile_matches, overlap),
        f"held array<struct<coverage: double, tiles: {_TILES_TYPE}>>",
        "item",
        "text",
    )
    matches = materialize(pairs.select("key", "item_id", inline(tile_columns["held"])))
    delete_materialized(items, item_seeds, candidates)
    return matches


def _select_seed_ngrams(items: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return each ``seed`` used as a join key for an item, with ``reach``, an upper bound on the words it covers.

    A common phrase would pair every item that contains it with every text that does. Unless common phrases alone meet
    an item's coverage threshold, a matching text must also share another seed. In that case the common seeds are
    dropped, and the number of words they cover is credited to every text as ``granted``.
    """
    seeds = items.select(
        "item_key", "n_words", posexplode("seeds").alias("place", "seed")
    )
    seed_flags = seeds.groupBy("seed").agg(
        (count_distinct("item_key") > _MAX_ITEMS_PER_SEED).alias("stock")
    )
    item_window = Window.partitionBy("item_key")
    is_common = col("stock")

    # Truncate each span at the start of the next common seed to avoid double-counting overlaps.
    following_window = item_window.orderBy(desc("place")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    span = least(
        F.min(when(is_common, col("place"))).over(following_window) - col("place"),
        lit(overlap.min_match),
    )
    seed_spans = lookup(seeds, seed_flags, "seed", "inner").withColumn(
        "span", when(is_common, span).otherwise(0)
    )
    covered_words = F.sum("span").over(item_window)
    credited_words = when(
        covered_words / col("n_words") < overlap.min_coverage, covered_words
    ).otherwise(0)
    selected_seeds = seed_spans.withColumn("granted", credited_words).filter(
        ~is_common | (col("granted") == 0)
    )
    max_covered_words = (count("*") * overlap.min_match).alias("reach")
    return selected_seeds.groupBy("item_key", "n_words", "granted", "seed").agg(
        max_covered_words
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _BLOOM_HASH_SHIFTS
        )
    )
    block_masks = (
        seeds.groupBy(col("seed").bitwiseAND(_BLOOM_FILTER_SIZE - 1))
        .agg(bit_or(bitmask))
        .toArrow()
    )
    bloom_filter = np.zeros(_BLOOM_FILTER_SIZE, np.int64)
    bloom_filter[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    return bloom_filter


def _seed_columns(
    text: str, overlap: OverlapConfig, bloom_filter: np.ndarray | None
) -> dict[str, Column]:
    return computed(
        partial(_extract_seed_ngrams, overlap.min_match, bloom_filter),
        "n_words bigint, seeds array<bigint>",
        text,
    )


def _extract_seed_ngrams(
    length: int, bloom_filter: np.ndarray | None, texts: pa.Array
) -> Fields:
    words = _normalise_words(texts)
    _, starts = sliding_windows(words.bounds, length)
    seeds = RollingHash(words.hashes()).of(starts, length).view(np.int64)
    for shift in () if bloom_filter is None else _BLOOM_HASH_SHIFTS:
        hits = np.flatnonzero(
            (bloom_filter[seeds & (_BLOOM_FILTER_SIZE - 1)] >> ((seeds >> shift) & 63))
            & 1
        )
        starts, seeds = starts[hits], seeds[hits]
    return {
        "n_words": words.counts(),
        "seeds": build_list_array(seeds, np.searchsorted(starts, words.bounds)),
    }


def _compute_tile_matches(
    overlap: OverlapConfig, items: pa.Array, texts: pa.Array
) -> Fields:
    matches = []
    word_hashes = [
        np.split(words.hashes(), words.bounds[1:-1])
        for words in map(_normalise_words, (items, texts))
    ]
    for item, text in zip(*word_hashes):
        tiles = greedy_string_tiling(item, text, overlap.min_match)
        coverage = sum(tile.n_words for tile in tiles) / len(item)
        matches.append(
            [(coverage, sorted(tiles))] if coverage >= overlap.min_coverage else []
        )
    return {"held": matches}


def _normalise_words(texts: pa.Array) -> Words:
    return Words.of(texts).lower(without=r"[^\p{L}\p{M}\p{N}]+").without_blanks()

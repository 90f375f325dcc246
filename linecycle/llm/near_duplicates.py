"""Cluster near-duplicate texts using ProbMinHash, LSH banding and exact verification.

1. Deduplicate identical texts, keyed by their fingerprint.
2. Hash each band of a text's signature to an LSH bucket.
3. Verify each bucket's members against its most central member, and compute connected components over the resulting
   edges. This resolves a group of near-duplicates of any size with a few comparisons per text.
4. Non-centre members of a bucket that are still in different components may be similar to each other. Instead of
   comparing all pairs, prune nearly all of them with a prefix filter on the rarest shared shingle and verify the rest.

Buckets are never capped or collected in a single task, and every similar pair that shares a bucket ends up in the
same cluster.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline_outer,
    isnull,
    least,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from linecycle.llm.batches import Fields, computed, build_list_array, build_struct_array
from linecycle.llm.corpus import fingerprint, unique_column_name
from linecycle.llm.probminhash import Shingles, probability_jaccard, compute_signatures
from linecycle.llm.words import RollingHash
from linecycle.operators.components import connected_components
from linecycle.operators.joins import semi_join, lookup
from linecycle.sources.folders import delete_materialized, materialize

_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters.

    Two texts match if the probability Jaccard similarity of their frequency-weighted shingles is at least
    ``threshold``. LSH misses a pair of similarity ``s`` with probability ``(1 - s ** band_size) ** bands``. With the
    defaults, that is 3e-6 at 0.8 and below 1e-12 at 0.9. A lower threshold requires a smaller ``band_size``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all sizes at least 1"
            )


def find_duplicate_clusters(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return each row's id, ``class_id``, ``class_size`` (in rows) and ``kept`` (whether its id equals ``class_id``).

    A cluster is a connected component of matching texts, identified by its smallest id, which is null only if all its
    ids are null. Case and whitespace differences are ignored. Texts shorter than a shingle match only if their words
    are equal, so all null, empty and blank texts form one cluster. Clustering depends only on the text, not the id.
    """
    sketches, components = _sketch_and_link(documents, similarity, text, id_column)
    rows = _with_component(sketches.select("id", "key"), components)
    clusters = rows.groupBy("component").agg(
        F.min("id").alias("class_id"), count("*").alias("class_size")
    )
    is_canonical = col("id").eqNullSafe(col("class_id")).alias("kept")
    return lookup(rows, clusters, "component").select(
        col("id").alias(id_column), "class_id", "class_size", is_canonical
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Keep exactly one unmodified row per cluster, as defined by ``find_duplicate_clusters``.

    The row with the smallest id is kept, nulls last. Ties are broken by a row hash, and identical rows are kept once.
    """
    sketches, components = _sketch_and_link(documents, similarity, text, id_column)
    key_column = unique_column_name(documents, "key")
    rank_column = unique_column_name(documents, "place")
    min_id_key = F.min(struct(isnull("id"), "id", "key"))["key"].alias(key_column)
    canonical_keys = (
        _with_component(sketches.select("id", "key"), components)
        .groupBy("component")
        .agg(min_id_key)
    )

    # Spark keeps only each task's top row per text before the shuffle, so heavily duplicated texts don't cause skew.
    tiebreaker = xxhash64(to_json(struct("*").dropFields(text)))
    dedup_window = Window.partitionBy(key_column).orderBy(
        col(id_column).asc_nulls_last(), tiebreaker
    )
    ranked = documents.withColumn(key_column, fingerprint(text)).withColumn(
        rank_column, row_number().over(dedup_window)
    )
    return (
        ranked.filter(col(rank_column) == 1)
        .join(canonical_keys.select(key_column), key_column)
        .drop(key_column, rank_column)
    )


def _sketch_and_link(
    documents: DataFrame, similarity: SimilarityConfig, text: str, id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's sketch (``id``, text ``key`` and LSH ``buckets``) and the connected components of the keys."""
    rows = documents.select(
        col(id_column).alias("id"),
        fingerprint(text).alias("key"),
        col(text).alias("text"),
    )
    buckets = computed(
        partial(_compute_lsh_buckets, similarity), "buckets array<bigint>", "text"
    )
    sketches = materialize(rows.withColumns(buckets).drop("text"))
    members = _find_shared_buckets(sketches)
    texts = materialize(
        semi_join(rows.drop("id"), members, "key").dropDuplicates(["key"])
    )

    non_centres = members.filter(col("key") != col("centre"))
    centre_pairs = non_centres.select(
        col("key").alias("one"), col("centre").alias("other")
    ).distinct()
    initial_components = connected_components(
        _verified(centre_pairs, texts, similarity), "one", "other"
    )

    assigned = _with_component(non_centres, initial_components)
    mixed_buckets = (
        assigned.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    unresolved = materialize(
        texts.join(
            semi_join(assigned, mixed_buckets, "bucket")
            .select("key", "component")
            .distinct(),
            "key",
        )
    )
    prefix_shingles = materialize(_select_prefix_shingles(unresolved, similarity))
    edges = _verified(
        _find_candidate_pairs(prefix_shingles, similarity.threshold),
        unresolved,
        similarity,
    )
    components = connected_components(edges.union(initial_components), "one", "other")
    delete_materialized(members, texts, unresolved, prefix_shingles)
    return sketches, components


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``key`` and the bucket's ``centre`` for each member of a bucket with at least two texts.

    The centre is the member with the most collisions across all its buckets. In a group of edited copies, this is the
    least edited one, which is similar to most of the others.
    """
    entries = sketches.dropDuplicates(["key"]).select(
        "key", explode("buckets").alias("bucket")
    )
    shared = materialize(
        lookup(
            entries,
            entries.groupBy("bucket").count().filter("count > 1"),
            "bucket",
            "inner",
        )
    )
    collision_counts = shared.withColumn(
        "met", F.sum(col("count") - 1).over(Window.partitionBy("key"))
    )
    centres = collision_counts.groupBy("bucket").agg(
        F.max(struct("met", "key"))["key"].alias("centre")
    )
    members = materialize(lookup(shared.drop("count"), centres, "bucket"))
    delete_materialized(shared)
    return members


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(rows, components.withColumnRenamed("node", "key"), "key")
    return joined.withColumn("component", coalesce("component", "key"))


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the key pairs (``one``, ``other``) whose exact text similarity meets the threshold."""
    for side in ("one", "other"):
        pairs = lookup(
            pairs, texts.select("key", "text").toDF(side, f"{side}_text"), side, "inner"
        )
    scores = computed(
        partial(_compute_pair_similarity, similarity.shingle_words),
        "similarity double",
        "one_text",
        "other_text",
    )
    return pairs.filter(
        scores["similarity"] >= similarity.threshold - _FLOAT_TOLERANCE
    ).select("one", "other")


def _select_prefix_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``key`` and ``profile`` for each shingle that could be the rarest one a text shares with a similar text.

    With shingles in ascending document frequency, the profile describes the suffix starting at that shingle: ``rest``
    shingles carrying ``rest_weight`` of the text's ``total`` weight. Similarity is at most ``rest_weight / total``.
    """
    schema = "total int, shingles array<struct<shingle: bigint, weight: int>>"
    with_shingles = texts.withColumns(
        computed(partial(_list_shingles, similarity.shingle_words), schema, "text")
    )
    shingles = with_shingles.select("key", "total", inline_outer("shingles"))
    shared = lookup(
        shingles,
        shingles.groupBy("shingle").count().filter("count > 1"),
        "shingle",
        "inner",
    )
    suffix_window = Window.partitionBy("key").orderBy(desc("count"), "shingle")
    suffix_stats = shared.withColumns(
        {
            "rest": row_number().over(suffix_window),
            "rest_weight": F.sum("weight").over(suffix_window),
        }
    )
    prefix_shingles = suffix_stats.filter(
        col("rest_weight") / col("total") >= similarity.threshold - _FLOAT_TOLERANCE
    )
    profile = struct("shingle", "component", "total", "rest", "rest_weight").alias(
        "profile"
    )
    return prefix_shingles.join(texts.select("key", "component"), "key").select(
        "key", profile
    )


def _find_candidate_pairs(prefix_shingles: DataFrame, threshold: float) -> DataFrame:
    """Return key pairs from different components that pass the prefix filter on their rarest shared shingle.

    If shared shingles make up fractions ``x`` and ``y`` of two texts' weights, the similarity is at most
    ``1 / (1 / x + 1 / y - 1)``, so one fraction must reach ``2t / (1 + t)`` for a threshold ``t``. Profiles are joined
    first and then expanded to texts, because the many texts of a large component have only a few distinct profiles.
    """
    threshold -= _FLOAT_TOLERANCE
    profiles = (
        prefix_shingles.select("profile")
        .distinct()
        .select("profile.shingle", "profile")
    )
    high_weight_profiles = profiles.filter(
        col("profile.rest_weight") / col("profile.total")
        >= 2 * threshold / (1 + threshold)
    )
    profile_pairs = lookup(
        profiles.toDF("shingle", "one"),
        high_weight_profiles.toDF("shingle", "other"),
        "shingle",
        "inner",
    )

    # The extra shingles in the longer suffix can't be shared, and each has a weight of at least 1.
    left, right = col("one"), col("other")
    max_overlap = least(left["rest"], right["rest"])
    x, y = (
        (side["rest_weight"] - (side["rest"] - max_overlap)) / side["total"]
        for side in (left, right)
    )
    pairs = profile_pairs.filter(
        (left["component"] != right["component"])
        & (1 / (1 / x + 1 / y - 1) >= threshold)
    )
    for side in ("one", "other"):
        pairs = lookup(pairs, prefix_shingles.toDF(f"{side}_key", side), side, "inner")
    keys = ("one_key", "other_key")
    return pairs.select(
        least(*keys).alias("one"), greatest(*keys).alias("other")
    ).distinct()


def _compute_lsh_buckets(similarity: SimilarityConfig, texts: pa.Array) -> Fields:
    signatures = compute_signatures(
        Shingles.of(texts, similarity.shingle_words),
        similarity.bands * similarity.band_size,
    )
    band_hashes = RollingHash(signatures.ravel()).of(
        np.arange(0, signatures.size, similarity.band_size), similarity.band_size
    )
    buckets = band_hashes.view(np.int64) ^ np.tile(
        np.arange(similarity.bands), len(texts)
    )
    return {
        "buckets": build_list_array(
            buckets, np.arange(len(texts) + 1) * similarity.bands
        )
    }


def _list_shingles(length: int, texts: pa.Array) -> Fields:
    shingles = Shingles.of(texts, length)
    shingle_structs = build_struct_array(
        shingle=shingles.hashes.view(np.int64), weight=shingles.weights
    )
    totals = np.add.reduceat(shingles.weights, shingles.bounds[:-1])
    return {
        "total": totals,
        "shingles": build_list_array(shingle_structs, shingles.bounds),
    }


def _compute_pair_similarity(length: int, ones: pa.Array, others: pa.Array) -> Fields:
    left = Shingles.of(ones, length)
    right = Shingles.of(others, length)
    return {
        "similarity": [
            probability_jaccard(left.of_text(i), right.of_text(i))
            for i in range(len(ones))
        ]
    }

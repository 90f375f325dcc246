"""SMOTE (Chawla et al., 2002): balance classes by interpolating between nearest neighbours in the minority class."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, get, lit, size, struct

from linecycle.functions.numbers import deterministic_uniform
from linecycle.ml.classifier import count_by_label
from linecycle.operators.joins import lookup
from linecycle.operators.neighbours import nearest_neighbours
from linecycle.operators.ranking import with_row_number
from linecycle.sources.folders import materialize


def generate_synthetic_rows(
    df: DataFrame, key: list[str], features: list[str], seed: int, k: int = 5
) -> DataFrame:
    """Generate enough minority-class rows to balance the classes, or none if that class has fewer than two rows.

    Each row has a 1-based ``synthetic_no`` and the minority ``label``. Its features are interpolated by ``weight``
    from a random ``parent`` to a random ``neighbour`` among the parent's ``k`` nearest minority rows; both are
    structs of the ``key`` columns. The result is deterministic for a seed, regardless of input order or partitioning.
    """
    class_counts = {0: 0, 1: 0, **count_by_label(df)}
    minority = min(class_counts, key=class_counts.get)
    num_synthetic = (
        class_counts[1 - minority] - class_counts[minority]
        if class_counts[minority] >= 2
        else 0
    )

    minority_rows = materialize(
        with_row_number(df.filter(col("label") == minority), (), key, "member")
    )
    row_struct = struct(*key, *features)
    parents = nearest_neighbours(minority_rows, "member", features, k)
    samples = df.sparkSession.range(1, num_synthetic + 1).select(
        col("id").alias("synthetic_no"),
        (
            floor(
                deterministic_uniform(seed, lit("parent"), "id")
                * class_counts[minority]
            )
            + 1
        ).alias("member"),
        deterministic_uniform(seed, lit("neighbour"), "id").alias("choice"),
        deterministic_uniform(seed, lit("weight"), "id").alias("weight"),
    )
    neighbour_id = get("neighbours", (col("choice") * size("neighbours")).cast("int"))
    pairs = lookup(
        samples,
        parents.select("member", "neighbours", row_struct.alias("parent")),
        "member",
    )
    neighbours = minority_rows.select("member", row_struct.alias("neighbour"))
    pairs = lookup(pairs.withColumn("member", neighbour_id), neighbours, "member")

    def interpolate(feature: str) -> Column:
        start, end = (
            col(f"{endpoint}.{feature}").cast("double")
            for endpoint in ("parent", "neighbour")
        )
        return (start + col("weight") * (end - start)).alias(feature)

    return pairs.select(
        "synthetic_no",
        lit(minority).alias("label"),
        *[
            struct(*[f"{endpoint}.{name}" for name in key]).alias(endpoint)
            for endpoint in ("parent", "neighbour")
        ],
        "weight",
        *map(interpolate, features),
    )

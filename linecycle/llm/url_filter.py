"""URL filtering with explicit allow/block rules, falling back to logistic regression on character n-grams."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from linecycle.functions.columns import ColumnOrName
from linecycle.functions.numbers import deterministic_uniform
from linecycle.llm.corpus import null_to_empty, unique_column_name
from linecycle.operators.joins import stack
from linecycle.sources.folders import delete_materialized, materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
HASHED_FEATURES = 2**17

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a ``path`` prefix on a host and its subdomains. ``host`` must be lowercase."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier. If the training data had fewer than two classes, every URL scores ``constant``."""

    regression: LogisticRegressionModel | None
    constant: float = 0.0


def extract_url_parts(url: ColumnOrName) -> dict[str, Column]:
    """Extract ``host`` (from the first ``://`` to ``/``, ``?`` or ``#``, A-Z lowercased) and the ``path`` after it."""
    host, path = (
        regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {
        "host": translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        "path": path,
    }


def fit_url_model(
    df: DataFrame,
    urls_per_class: int = 5000,
    seed: int = 0,
    url_col: str = "url",
    label_col: str = "blocked",
) -> UrlModel:
    """Fit a logistic regression on up to ``urls_per_class`` distinct URLs per value of the boolean ``label_col``.

    Class weights are balanced, however rare either class is. Rows with a null URL or label are dropped.
    """
    urls_df = (
        df.select(col(url_col).alias("url"), col(label_col).cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    class_dfs = [
        urls_df.filter(col("label") == label).orderBy(
            deterministic_uniform(seed, "url"), "url"
        )
        for label in (0, 1)
    ]
    sample_df = materialize(
        stack(*[class_df.limit(urls_per_class) for class_df in class_dfs])
    )
    label_counts = dict(sample_df.groupBy("label").count().collect())
    if len(label_counts) < 2:
        model = UrlModel(None, float(1 in label_counts))
    else:
        weight = when(col("label") == 1, label_counts[0] / label_counts[1]).otherwise(
            1.0
        )
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=0.01,
            standardization=False,
            maxIter=40,
            tol=1e-4,
        )
        model = UrlModel(
            estimator.fit(
                _with_features(
                    sample_df.withColumn("weight", weight), "url", "features"
                )
            )
        )
    delete_materialized(sample_df)
    return model


def classify_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score``, in the JVM and without a shuffle.

    The longest matching rule takes precedence, with ties broken by input order. If no rule matches, ``rule`` is null
    and the URL is blocked when its score exceeds ``threshold``. A URL that is null or lacks ``://`` has an empty host
    and path.
    """
    host, path = extract_url_parts(url_col).values()
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    rule = coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
    score_col = unique_column_name(df, "score")
    verdict = coalesce(
        rule["verdict"], when(col(score_col) > threshold, BLOCK).otherwise(ALLOW)
    )
    new_cols = {
        "host": host,
        "path": path,
        "rule": rule["name"],
        "verdict": verdict,
        "block_score": col(score_col),
    }
    return (
        _with_score(df, model, url_col, score_col).withColumns(new_cols).drop(score_col)
    )


def _with_score(
    df: DataFrame, model: UrlModel, url_col: str, output_col: str
) -> DataFrame:
    if model.regression is None:
        return df.withColumn(output_col, lit(model.constant))
    features_col = unique_column_name(df, "features")
    lr = (
        model.regression.copy()
        .setFeaturesCol(features_col)
        .setProbabilityCol(output_col)
    )
    scored_df = (
        lr.setRawPredictionCol("")
        .setPredictionCol("")
        .transform(_with_features(df, url_col, features_col))
    )
    return scored_df.withColumn(output_col, vector_to_array(col(output_col))[1]).drop(
        features_col
    )


def _with_features(df: DataFrame, url_col: str, output_col: str) -> DataFrame:
    """Add a binary feature vector of hashed n-grams. Host and path n-grams are treated as separate features."""
    ngrams_col = unique_column_name(df, "ngrams")
    ngrams_df = df.withColumn(
        ngrams_col,
        concat(*[_ngrams(*part) for part in extract_url_parts(url_col).items()]),
    )
    hashing_tf = HashingTF(
        numFeatures=HASHED_FEATURES,
        binary=True,
        inputCol=ngrams_col,
        outputCol=output_col,
    )
    return hashing_tf.transform(ngrams_df).drop(ngrams_col)


def _ngrams(prefix: str, url_part: Column) -> Column:
    # A regex lookahead extracts overlapping n-grams in one pass; each substring call would rescan from the start.
    padded = concat(lit("^"), url_part, lit("$"))
    ngrams = concat(
        *[regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))")) for n in NGRAM_LENGTHS]
    )
    return transform(ngrams, lambda ngram: concat(lit(prefix), ngram))

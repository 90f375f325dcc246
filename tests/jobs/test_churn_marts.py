"""Tests for the churn marts as model inputs."""

from pathlib import Path

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from linecycle.ml.comparison import ESTIMATORS, METRICS
from linecycle.plans.postpaid.mart import (
    CATEGORICAL_COLUMNS,
    postpaid_model_table,
    postpaid_port_risk_ranking,
)
from linecycle.plans.prepaid.mart import prepaid_churn_model_comparison
from linecycle.vocabulary import LINE_ID, MSISDN
from tests.support.results import assert_rows, collect_sorted_rows


def test_port_out_classifiers_are_ranked_by_auc(spark, large_sample, out):
    ranking = (
        prepaid_churn_model_comparison(spark, large_sample, out=out)
        .toPandas()
        .sort_values("place")
    )
    assert sorted(ranking["model"]) == sorted(ESTIMATORS) and ranking[
        "place"
    ].tolist() == [1, 2, 3]
    assert ranking["auc"].is_monotonic_decreasing and (ranking["auc"] > 0.7).all()
    assert ranking[list(METRICS)].stack().between(0, 1).all()
    # Rebalanced models overpredict the minority class; without rebalancing they would rarely predict it.
    assert (ranking["recall"] > ranking["precision"]).all()

    output_dir = Path(out, "prepaid_churn", "202401")
    assert {path.name for path in output_dir.glob("[!_]*")} == {
        "base",
        "signals",
        "timing",
        "spending",
        "mart",
    }
    counts = (
        spark.read.parquet(str(output_dir / "mart"))
        .selectExpr("count(*)", "sum(label)")
        .first()
    )
    assert set(zip(ranking["lines"], ranking["positives"])) == {tuple(counts)}


def test_postpaid_model_table_is_numeric_with_no_null_features(spark, rough, out):
    line_count = postpaid_model_table(spark, rough, out=out).count()
    stored = spark.read.csv(
        f"{out}/postpaid_churn/20240229/model_table.csv", header=True, inferSchema=True
    )
    assert {"gb_30d", "last_bill", "lifetime_spend", *CATEGORICAL_COLUMNS} <= set(
        stored.columns
    )
    assert "string" not in dict(stored.dtypes).values()
    assert stored.drop(MSISDN).dropna().count() == line_count


def test_port_risk_ranking_covers_eligible_lines_and_meets_auc_threshold(
    spark, large_sample, out
):
    ranking = postpaid_port_risk_ranking(spark, large_sample, out=out)
    output_dir = f"{out}/postpaid_churn/20240229"
    eligible = spark.read.parquet(f"{output_dir}/mart").where(
        "high_risk = 0 AND port_created = 0"
    )
    assert_rows(
        ranking.select(LINE_ID, "port_churn"),
        collect_sorted_rows(eligible.select(LINE_ID, "port_churn")),
    )
    assert (
        BinaryClassificationEvaluator(
            rawPredictionCol="probability", labelCol="port_churn"
        ).evaluate(ranking)
        > 0.65
    )

    stored = spark.read.csv(
        f"{output_dir}/port_risk_ranking.csv", header=True, inferSchema=True
    ).toPandas()
    assert stored.columns.tolist() == [
        LINE_ID,
        "port_churn",
        "fold",
        "probability",
        "place",
    ]
    assert (
        set(stored["fold"]) == {1, 2, 3, 4, 5}
        and stored["probability"].between(0, 1).all()
    )
    ranks = stored.sort_values(["probability", LINE_ID], ascending=[False, True])[
        "place"
    ]
    assert ranks.tolist() == list(range(1, len(stored) + 1))

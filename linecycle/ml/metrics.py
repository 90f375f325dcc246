"""Classification metrics for ``prediction`` against ``label``, derived from each group's confusion matrix counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from linecycle.functions.columns import Names, as_names
from linecycle.functions.numbers import or_zero, percent, safe_divide

# The cells of the confusion matrix, as (label, prediction).
CONFUSION_CELLS = {"TP": (1, 1), "FP": (0, 1), "FN": (1, 0), "TN": (0, 0)}


def confusion_counts(df: DataFrame, by: Names = ()) -> DataFrame:
    """Return one row per group with the counts ``TP``, ``FP``, ``FN`` and ``TN``."""
    count_exprs = [
        count_if((col("label") == label) & (col("prediction") == prediction)).alias(
            cell
        )
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return df.groupBy(*as_names(by)).agg(*count_exprs)


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Unpivot ``confusion_counts`` to four rows per group: the ``cell``, its ``total`` and its ``pct`` of the group."""
    cells = [
        struct(
            lit(cell).alias("cell"),
            col(cell).alias("total"),
            percent(cell, _total_count()).alias("pct"),
        )
        for cell in CONFUSION_CELLS
    ]
    return _explode_structs(counts, cells)


def classification_report(counts: DataFrame) -> DataFrame:
    """Return metrics per group and ``label`` from ``confusion_counts``. Ratios with a zero denominator are 0."""
    return _explode_structs(
        counts,
        [_class_metrics(0, "TN", "FP", "FN"), _class_metrics(1, "TP", "FN", "FP")],
    )


def _class_metrics(label: int, tp_col: str, fn_col: str, fp_col: str) -> Column:
    tp = col(tp_col)
    support = tp + col(fn_col)
    predicted = tp + col(fp_col)
    return struct(
        lit(label).alias("label"),
        support.alias("support"),
        predicted.alias("predicted"),
        tp.alias("hits"),
        or_zero(safe_divide(tp, predicted)).alias("precision"),
        or_zero(safe_divide(tp, support)).alias("recall"),
        or_zero(safe_divide(2 * tp, predicted + support)).alias("f1"),
        percent(tp, _total_count()).alias("hits_pct"),
        or_zero(safe_divide(col("TP") + col("TN"), _total_count())).alias("accuracy"),
    )


def _total_count() -> Column:
    return sum(map(col, CONFUSION_CELLS))


def _explode_structs(counts: DataFrame, structs: list[Column]) -> DataFrame:
    return counts.select(
        *counts.drop(*CONFUSION_CELLS).columns, inline(array(*structs))
    )

"""Binary classification metrics as column expressions over confusion counts.

Every metric except ROC AUC is a function of TP, FP, TN, FN, so a metric
table is one aggregation (the four counts per scope) followed by column
arithmetic. 0/0 gives 0 throughout; positive class is 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The metric keys of a report row, in report order.
METRIC_KEYS = [
    "accuracy", "balanced_accuracy",
    "precision_macro", "recall_macro", "f1_macro",
    "precision_micro", "recall_micro", "f1_micro",
    "precision_weighted", "recall_weighted", "f1_weighted",
    "mcc", "roc_auc",
    "TP", "FP", "TN", "FN",
    "precision_pos_yes", "recall_pos_yes", "f1_pos_yes",
    "precision_pos_no", "recall_pos_no", "f1_pos_no", "specificity_tnr",
]

# Rate metrics (no counts, no AUC) of the classification metric table.
RATE_KEYS = [k for k in METRIC_KEYS if k not in ("roc_auc", "TP", "FP", "TN", "FN")]

COUNT_KEYS = ["TP", "FP", "TN", "FN"]


def confusion_aggs(label: Column, truth: Column) -> list[Column]:
    """TP, FP, TN, FN as aggregate expressions (labels fixed to 0 / 1)."""
    def cnt(cond):
        return F.count(F.when(cond, F.lit(1)))
    return [cnt((label == 1) & (truth == 1)).alias("TP"),
            cnt((label == 1) & (truth == 0)).alias("FP"),
            cnt((label == 0) & (truth == 0)).alias("TN"),
            cnt((label == 0) & (truth == 1)).alias("FN")]


def _div(a: Column, b: Column) -> Column:
    """a / b with 0/0 (and x/0) giving 0."""
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def metric_columns(tp: Column, fp: Column, tn: Column, fn: Column) -> dict[str, Column]:
    """All rate metrics from the four counts (see module docstring)."""
    tp, fp, tn, fn = (c.cast("double") for c in (tp, fp, tn, fn))
    n = tp + fp + tn + fn
    p_yes, r_yes = _div(tp, tp + fp), _div(tp, tp + fn)
    f_yes = _div(2 * tp, 2 * tp + fp + fn)
    p_no, r_no = _div(tn, tn + fn), _div(tn, tn + fp)
    f_no = _div(2 * tn, 2 * tn + fn + fp)
    true_yes, true_no = tp + fn, tn + fp
    # classes present in truth or prediction (macro averages)
    has_yes = ((tp + fn + fp) > 0).cast("double")
    has_no = ((tn + fp + fn) > 0).cast("double")
    n_cls = has_yes + has_no

    def macro(a, b):
        return _div(a * has_yes + b * has_no, n_cls)

    # classes present in truth only (balanced accuracy)
    t_yes = (true_yes > 0).cast("double")
    t_no = (true_no > 0).cast("double")
    acc = _div(tp + tn, n)
    den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    mcc = F.when(den == 0, F.lit(0.0)).otherwise((tp * tn - fp * fn) / den)
    return {
        "accuracy": acc,
        "balanced_accuracy": _div(r_yes * t_yes + r_no * t_no, t_yes + t_no),
        "precision_macro": macro(p_yes, p_no),
        "recall_macro": macro(r_yes, r_no),
        "f1_macro": macro(f_yes, f_no),
        "precision_micro": acc,
        "recall_micro": acc,
        "f1_micro": acc,
        "precision_weighted": _div(p_yes * true_yes + p_no * true_no, n),
        "recall_weighted": _div(r_yes * true_yes + r_no * true_no, n),
        "f1_weighted": _div(f_yes * true_yes + f_no * true_no, n),
        "mcc": mcc,
        "precision_pos_yes": p_yes,
        "recall_pos_yes": r_yes,
        "f1_pos_yes": f_yes,
        "precision_pos_no": p_no,
        "recall_pos_no": r_no,
        "f1_pos_no": f_no,
        "specificity_tnr": r_no,
    }


def with_metrics(counts: DataFrame, keys: list[str] = RATE_KEYS) -> DataFrame:
    """Add metric columns to a frame holding TP, FP, TN, FN columns."""
    m = metric_columns(F.col("TP"), F.col("FP"), F.col("TN"), F.col("FN"))
    return counts.select("*", *[m[k].alias(k) for k in keys])


def to_long(wide: DataFrame, id_cols: list[str], keys: list[str],
            metric_col: str = "metric", value_col: str = "value") -> DataFrame:
    """Unpivot metric columns into (metric, value) rows (double values)."""
    cast = wide.select(*id_cols, *[F.col(k).cast("double").alias(k) for k in keys])
    return cast.unpivot(id_cols, keys, metric_col, value_col)


def round_half_up(c: Column, digits: int = 4) -> Column:
    """Presentation rounding, half away from zero (not banker's rounding)."""
    return F.round(c, digits)

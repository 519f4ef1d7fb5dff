"""Scoring predictions: confusion counts, metric tables and exact ROC AUC.

Scopes ('overall' plus one per version) are produced in a single pass: each
prediction row is expanded into its scopes and one aggregation counts all of
them, so the predictions are read once and shuffled once (after a map-side
partial count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.metrics import (
    COUNT_KEYS, RATE_KEYS, confusion_aggs, round_half_up, to_long, with_metrics)
from crowdlens.operators.ranks import running_total


def overall_and_version(version: Column) -> Column:
    """Array of the scopes a row belongs to: ('overall', null) and, when the
    version is known, ('version', v)."""
    overall = F.struct(F.lit("overall").alias("scope"), F.lit(None).cast("int").alias("version"))
    per = F.struct(F.lit("version").alias("scope"), version.cast("int").alias("version"))
    return F.when(version.isNull(), F.array(overall)).otherwise(F.array(overall, per))


def scoped_counts(preds: DataFrame, group_cols: list[str] = (), version: str = "SurveyVersion",
                  label: str = "label", truth: str = "y", scopes: Column | None = None) -> DataFrame:
    """TP, FP, TN, FN per (group_cols, scope, version)."""
    sc = scopes if scopes is not None else overall_and_version(F.col(version))
    exploded = preds.select(*group_cols, F.col(label).alias("_label"), F.col(truth).alias("_truth"),
                            F.explode(sc).alias("_s"))
    return (exploded.groupBy(*group_cols, F.col("_s.scope").alias("scope"),
                             F.col("_s.version").alias("version"))
            .agg(*confusion_aggs(F.col("_label"), F.col("_truth"))))


def confusion_counts(preds: DataFrame, version: str = "SurveyVersion") -> DataFrame:
    """Confusion counts overall and per version (columns scope, version, TP..FN)."""
    return scoped_counts(preds, version=version).select("scope", "version", *COUNT_KEYS)


def classification_metrics_long(preds: DataFrame, version: str = "SurveyVersion",
                                keys: list[str] = RATE_KEYS, group_cols: list[str] = ()) -> DataFrame:
    """Rate metrics per scope in long form: (scope, version, metric, value)."""
    counts = scoped_counts(preds, list(group_cols), version=version)
    wide = with_metrics(counts, keys)
    return to_long(wide, [*group_cols, "scope", "version"], keys)


def majority_metrics_wide(preds: DataFrame) -> DataFrame:
    """Counts, accuracy and yes-class F1 in one row per scope."""
    counts = scoped_counts(preds)
    wide = with_metrics(counts, ["accuracy", "f1_pos_yes"])
    return wide.select("scope", "version",
                       (F.col("TP") + F.col("FP") + F.col("TN") + F.col("FN")).alias("n_questions"),
                       *COUNT_KEYS, "accuracy", "f1_pos_yes")


def fold_macro_metrics(preds: DataFrame, version: str = "SurveyVersion") -> DataFrame:
    """Fold-macro summary as the per-response experiment reports it.

    Per version: accuracy, balanced accuracy, macro F1 and MCC rounded half
    up to 4 decimals, then averaged over versions; counts are summed.
    """
    keys = ["accuracy", "balanced_accuracy", "f1_macro", "mcc"]
    per = with_metrics(scoped_counts(preds, version=version).filter(F.col("scope") == "version"), keys)
    agg = per.agg(*[F.avg(round_half_up(F.col(k))).alias(k) for k in keys],
                  *[F.sum(c).cast("double").alias(c) for c in COUNT_KEYS])
    return agg.unpivot([], [*keys, *COUNT_KEYS], "metric", "value")


def exact_auc(scored: DataFrame, group_cols: list[str], score: str = "score", truth: str = "y",
              keep_empty: bool = False) -> DataFrame:
    """Exact ROC AUC per group: P(random positive scores above a random
    negative), ties counting one half; null when a class is missing.

    Rows are first collapsed to one per distinct (group, score) with positive
    and negative counts; the negatives below each score are a running total.
    Rows without a score count for nothing. Groups in which no row has one are
    left out, unless ``keep_empty`` is set.
    """
    g = list(group_cols)
    held = F.col(score).isNotNull()
    rows = scored.where(F.col(truth).isNotNull() if keep_empty else held & F.col(truth).isNotNull())
    points = rows.groupBy(*g, F.col(score).alias("s")).agg(
        F.count_if(held & (F.col(truth) == 1)).alias("pos"), F.count_if(held & (F.col(truth) == 0)).alias("neg"))
    agg = running_total(points, g, "s", "neg", "neg_below").groupBy(*g).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_num"),
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return agg.select(*g, auc.alias("auc"), "n_pos", "n_neg")


BEHAVIOUR_SIGNALS = ["ConfidenceLevel", "DecisionTime", "ClickCount", "FirstClick", "LastClick",
                     "DecisionTimeFract", "TimeDiff_FCnLC", "ExplanationsLen"]


def behaviour_signal_auc(labelled: DataFrame) -> DataFrame:
    """How well each behaviour ranks right responses above wrong ones, overall and per version.

    ``labelled`` has the base features of each response. A vote that maps to no label is wrong.
    """
    right = F.coalesce(F.col("vote01") == F.col("gold01"), F.lit(False)).cast("int")
    signals = F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).cast("double").alias("value"))
                        for s in BEHAVIOUR_SIGNALS])
    rows = (labelled.select(right.alias("y"), signals.alias("signals"),
                            F.explode(overall_and_version(F.col("SurveyVersion"))).alias("at"))
            .select("y", "at.*", F.inline("signals")))
    return exact_auc(rows, ["signal", "scope", "version"], score="value", keep_empty=True).withColumnsRenamed(
        {"n_pos": "n_correct", "n_neg": "n_wrong"})

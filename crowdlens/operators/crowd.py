"""Question-level crowd aggregates: votes, behaviour, gold and scores.

A question is ``(SurveyVersion, QuestionNum)``; rows missing either are left
out. Every table here is one ``groupBy`` on that key (partial aggregation on
the map side, one shuffle), so a question that draws a large share of all
responses is combined in pieces before it reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.labels import strip_space, to01
from crowdlens.functions.numeric import binary_entropy
from crowdlens.sources.tables import (
    QUESTION_KEY, SCORE_COLUMNS, keyed, labelled_responses, with_labels)

CROWD_FEATURES = [
    "n_total", "n_yes", "n_no", "prop_yes", "prop_no", "vote_entropy",
    "conf_mean", "conf_std", "mean_conf_yes", "mean_conf_no",
    "time_mean", "time_std", "clicks_mean", "clicks_std",
]

# Feature groups of the crowd experiment (used by group ablations).
CROWD_GROUPS = {
    "vote": ["n_total", "n_yes", "n_no", "prop_yes", "prop_no", "vote_entropy"],
    "conf": ["conf_mean", "conf_std", "mean_conf_yes", "mean_conf_no"],
    "time": ["time_mean", "time_std"],
    "clicks": ["clicks_mean", "clicks_std"],
}


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def mode_label(n_one: Column, n_zero: Column) -> Column:
    """Most frequent of two labels; a tie goes to 0."""
    return F.when(n_one > n_zero, F.lit(1)).otherwise(F.lit(0))


def crowd_features(responses: DataFrame) -> DataFrame:
    """Crowd feature table: one row per question with a mapped gold.

    Only responses whose gold maps count. ``n_total`` includes null votes and
    ``n_no = n_total - n_yes``, so a null vote counts as "no". Standard
    deviations are sample deviations (null below two values); ``y`` is the
    most frequent mapped gold, ties to 0.
    """
    rows = keyed(labelled_responses(responses))
    agg = rows.groupBy(*QUESTION_KEY).agg(
        F.count(F.lit(1)).alias("n_total"),
        _count_if(F.col("vote01") == 1).alias("n_yes"),
        _count_if(F.col("gold01") == 1).alias("_g1"),
        _count_if(F.col("gold01") == 0).alias("_g0"),
        F.avg("ConfidenceLevel").alias("conf_mean"),
        F.stddev_samp("ConfidenceLevel").alias("conf_std"),
        F.avg(F.when(F.col("vote01") == 1, F.col("ConfidenceLevel"))).alias("mean_conf_yes"),
        F.avg(F.when(F.col("vote01") == 0, F.col("ConfidenceLevel"))).alias("mean_conf_no"),
        F.avg("DecisionTime").alias("time_mean"),
        F.stddev_samp("DecisionTime").alias("time_std"),
        F.avg("ClickCount").alias("clicks_mean"),
        F.stddev_samp("ClickCount").alias("clicks_std"),
    )
    prop = F.col("n_yes") / F.col("n_total")
    return agg.select(
        *QUESTION_KEY,
        "n_total", "n_yes",
        (F.col("n_total") - F.col("n_yes")).alias("n_no"),
        prop.alias("prop_yes"),
        (F.lit(1.0) - prop).alias("prop_no"),
        binary_entropy(prop).alias("vote_entropy"),
        "conf_mean", "conf_std", "mean_conf_yes", "mean_conf_no",
        "time_mean", "time_std", "clicks_mean", "clicks_std",
        mode_label(F.col("_g1"), F.col("_g0")).cast("int").alias("y"),
    )


def crowd_gold(responses: DataFrame) -> DataFrame:
    """Per question: the most frequent mapped gold (ties to 0), how many
    responses carry a mapped gold and how many of those agree with it."""
    rows = keyed(labelled_responses(responses))
    agg = rows.groupBy(*QUESTION_KEY).agg(
        _count_if(F.col("gold01") == 1).alias("_g1"),
        _count_if(F.col("gold01") == 0).alias("_g0"))
    y = mode_label(F.col("_g1"), F.col("_g0"))
    return agg.select(
        *QUESTION_KEY,
        y.cast("int").alias("y"),
        (F.col("_g1") + F.col("_g0")).alias("n_gold"),
        F.when(y == 1, F.col("_g1")).otherwise(F.col("_g0")).alias("n_agree"))


def question_facts(responses: DataFrame) -> DataFrame:
    """Per question: median algorithm scores over all its responses and the gold
    label (as :func:`crowd_gold`, null without a mapped gold), in one aggregation."""
    rows = keyed(with_labels(responses))
    agg = rows.groupBy(*QUESTION_KEY).agg(
        *[F.median(c).alias(c) for c in SCORE_COLUMNS],
        _count_if(F.col("gold01") == 1).alias("_g1"),
        _count_if(F.col("gold01") == 0).alias("_g0"))
    y = F.when(F.col("_g1") + F.col("_g0") > 0, mode_label(F.col("_g1"), F.col("_g0")))
    return agg.select(*QUESTION_KEY, *SCORE_COLUMNS, y.cast("int").alias("y"))


def scored_truth(responses: DataFrame) -> DataFrame:
    """:func:`question_facts` of the questions with a mapped gold."""
    return question_facts(responses).filter(F.col("y").isNotNull())


def question_truth(responses: DataFrame) -> DataFrame:
    """``(SurveyVersion, QuestionNum, y)`` for questions with a mapped gold."""
    return crowd_gold(responses).select(*QUESTION_KEY, "y")


def gold_mode_raw(responses: DataFrame) -> DataFrame:
    """Gold from the most frequent *raw* gold text, mapped afterwards.

    Texts are counted exactly as stored; null is a value of its own and is
    compared as the text 'nan' on ties; ties go to the smallest text in
    code-point order. Questions whose winning text maps to nothing are left
    out. Two aggregations: counts per (question, text), then the winner per
    question over those few rows.
    """
    counts = keyed(responses).groupBy(*QUESTION_KEY, "ActualAnswer").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct(
        (-F.col("n")).alias("neg_n"),
        F.coalesce(F.col("ActualAnswer"), F.lit("nan")).alias("text"),
        F.col("ActualAnswer").isNull().alias("is_null"),
        F.col("ActualAnswer").alias("gold_text"))
    winners = counts.groupBy(*QUESTION_KEY).agg(F.min(order).alias("w"))
    out = winners.select(*QUESTION_KEY, F.col("w.gold_text").alias("gold_text"))
    out = out.withColumn("y", to01("gold_text"))
    return out.filter(F.col("y").isNotNull())


def question_scores(responses: DataFrame) -> DataFrame:
    """Median of each algorithm score per question (nulls skipped, even
    counts interpolated) and the number of responses.

    Scores describe the table pair, so a question holds only a handful of
    distinct values and the exact ``median`` stays small per group.
    """
    return keyed(responses).groupBy(*QUESTION_KEY).agg(
        *[F.median(c).alias(c) for c in SCORE_COLUMNS],
        F.count(F.lit(1)).alias("n_rows"))


def first_in_order(value: Column, keep: Column) -> Column:
    """Value of the earliest row (submitted_at, response_id) where ``keep``.

    ``min`` over a struct is a regular aggregate with a partial step; null
    structs (rows not kept) are skipped.
    """
    return F.min(F.when(keep, F.struct(F.col("submitted_at"), F.col("response_id"),
                                        value.alias("v"))))["v"]


def first_scores(responses: DataFrame) -> DataFrame:
    """First non-null value of each score per question in response order."""
    return keyed(responses).groupBy(*QUESTION_KEY).agg(
        *[first_in_order(F.col(c), F.col(c).isNotNull()).alias(c) for c in SCORE_COLUMNS])


def _non_blank(c: str) -> Column:
    return F.col(c).isNotNull() & (strip_space(F.col(c)) != F.lit(""))


def first_non_blank(responses: DataFrame, cols: list[str] = ("Browser", "OS")) -> DataFrame:
    """First stored value per question that is neither null nor blank; ''
    when there is none. Values are kept exactly as stored."""
    return keyed(responses).groupBy(*QUESTION_KEY).agg(
        *[F.coalesce(first_in_order(F.col(c), _non_blank(c)), F.lit("")).alias(c) for c in cols])


def score_question_table(responses: DataFrame) -> DataFrame:
    """Question table of the score-only baseline: median scores, raw-mode
    gold and the first non-blank Browser, for questions whose raw-mode gold
    maps to a label."""
    q = keyed(responses)
    feats = q.groupBy(*QUESTION_KEY).agg(
        *[F.median(c).alias(c) for c in SCORE_COLUMNS],
        F.coalesce(first_in_order(F.col("Browser"), _non_blank("Browser")), F.lit("")).alias("Browser"))
    gold = gold_mode_raw(responses).select(*QUESTION_KEY, F.col("y").cast("int").alias("y"))
    return feats.join(gold, QUESTION_KEY, "inner").select(
        *QUESTION_KEY, *SCORE_COLUMNS, "Browser", "y")


def crowd_tus_table(responses: DataFrame) -> DataFrame:
    """Crowd features plus the first non-null score of each algorithm."""
    return crowd_features(responses).join(first_scores(responses), QUESTION_KEY, "left")


def majority_predictions(responses: DataFrame) -> DataFrame:
    """Crowd-majority predictor for every question that has a mapped gold.

    ``label`` is 1 when mapped yes votes exceed half of all the question's
    responses (null votes and responses without a mapped gold count in the
    denominator); ``y`` is the most frequent mapped gold, ties to 0.
    """
    rows = keyed(with_labels(responses))
    agg = rows.groupBy(*QUESTION_KEY).agg(
        F.count(F.lit(1)).alias("n_responses"),
        _count_if(F.col("vote01") == 1).alias("n_yes"),
        _count_if(F.col("gold01") == 1).alias("_g1"),
        _count_if(F.col("gold01") == 0).alias("_g0"))
    prop = F.col("n_yes") / F.col("n_responses")
    return (agg.filter((F.col("_g1") + F.col("_g0")) > 0)
            .select(*QUESTION_KEY, "n_responses", "n_yes",
                    binary_entropy(prop).alias("vote_entropy"),
                    mode_label(F.col("_g1"), F.col("_g0")).cast("int").alias("y"),
                    F.when(F.col("n_yes") * 2 > F.col("n_responses"), F.lit(1)).otherwise(F.lit(0))
                    .cast("int").alias("label")))

"""Leave-one-version-out folds and the leakage-safe per-response features.

A fold holds out one survey version: its responses are the test side, all
other labelled responses (null versions included) the train side. Train
statistics of a fold are the combination of per-version partial aggregates
over the versions that are not held out: each (key, version) partial is
computed once with one shuffle, then copied to the few folds it trains and
re-aggregated. The response log itself is never copied per fold except
where a per-fold response table is the requested output.

The fold list is a handful of survey versions, so it is kept on the driver
and enters plans as literals.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.labels import strip_space
from crowdlens.functions.numeric import minmax_scale, range_scale, safe_ratio
from crowdlens.session import shared_root
from crowdlens.sources.lasting import replace_parts
from crowdlens.sources.tables import QUESTION_KEY, keyed, labelled_responses

# The per-response feature universe, by group.
PERUSER_GROUPS = {
    "CLICK": ["LastClick", "IsSingleClick", "ClickCount", "TimeDiff_FCnLC"],
    "USER_META": ["Browser", "OS", "Age", "Education", "EngProf", "Major", "ResolutionLen"],
    "HUMAN_LABEL": ["IsExp", "ExplanationsLen", "ExplanationsLen_scaled", "SurveyAnswer01"],
    "DECISIONTIME": ["DecisionTime", "OverallSurveyDT", "MIDT", "ISDT", "MEDT", "ESDT",
                     "DecisionTimeFract", "DecisionTimeFract_scaled"],
    "CONFIDENCE": ["ConfidenceLevel", "MICL", "ISCL", "MECL", "ESCL", "ConfidenceLevel_Dec"],
    "QUANTIFIED": ["Majority", "NoCY", "NoCN", "Diff_CAns"],
}
PERUSER_FEATURES = [c for cols in PERUSER_GROUPS.values() for c in cols]
# Fixed categorical split of the per-response features.
PERUSER_CATEGORICAL = ["Browser", "OS", "Age", "Education", "EngProf", "Major", "ResolutionLen",
                       "SurveyAnswer01", "IsExp"]
PERUSER_NUMERIC = [c for c in PERUSER_FEATURES if c not in PERUSER_CATEGORICAL]
# What the features of a response are made of, apart from its rater's profile.
RESPONSE_INPUTS = ["response_id", "ByWho", "SurveyVersion", "QuestionNum", "vote01", "gold01", "LastClick",
                   "IsSingleClick", "ClickCount", "TimeDiff_FCnLC", "Browser", "OS", "IsExp", "ExplanationsLen",
                   "DecisionTime", "OverallSurveyDT", "DecisionTimeFract", "ConfidenceLevel", "ConfidenceLevel_Dec"]


@dataclass(frozen=True)
class Fold:
    version: int
    n_test: int
    n_train: int


def version_counts(labelled: DataFrame) -> DataFrame:
    """Labelled responses per non-null version (the fold candidates)."""
    return (labelled.filter(F.col("SurveyVersion").isNotNull())
            .groupBy("SurveyVersion").agg(F.count(F.lit(1)).alias("n_responses")))


def plan_folds(labelled: DataFrame) -> list[Fold]:
    """Folds with both sides non-empty; fails when none remains.

    One small aggregation (a row per version) reaches the driver.
    """
    rows = labelled.groupBy("SurveyVersion").agg(F.count(F.lit(1)).alias("n")).collect()
    total = sum(r["n"] for r in rows)
    folds = [Fold(r["SurveyVersion"], r["n"], total - r["n"])
             for r in rows if r["SurveyVersion"] is not None]
    folds = sorted((f for f in folds if f.n_test > 0 and f.n_train > 0), key=lambda f: f.version)
    if not folds:
        raise ValueError("no leave-one-version-out fold has both a train and a test side")
    return folds


def fold_ids(folds: list[Fold]) -> list[int]:
    return [f.version for f in folds]


def train_folds_of(version: Column, folds: list[int]) -> Column:
    """Array of the folds a row trains: every fold except its own version."""
    arr = F.array(*[F.lit(h) for h in folds]) if folds else F.array().cast("array<int>")
    return F.filter(arr, lambda h: ~h.eqNullSafe(version))


def lovo_assignments(labelled: DataFrame, folds: list[int]) -> DataFrame:
    """(fold, response_id, side) for every labelled response and fold."""
    arr = F.array(*[F.lit(h) for h in folds])
    return labelled.select("response_id", "SurveyVersion", F.explode(arr).alias("fold")).select(
        F.col("fold").cast("int").alias("fold"), "response_id",
        F.when(F.col("SurveyVersion").eqNullSafe(F.col("fold")), F.lit("test"))
        .otherwise(F.lit("train")).alias("side"))


def response_base_features(responses: DataFrame) -> DataFrame:
    """Per-response base columns derived from clicks, times and text."""
    is_exp = F.coalesce(strip_space(F.col("Explanation")) != F.lit(""), F.lit(False))
    return responses.select(
        "*",
        is_exp.cast("int").alias("IsExp"),
        F.when(is_exp, F.char_length("Explanation")).otherwise(F.lit(0)).cast("int").alias("ExplanationsLen"),
        (F.col("LastClick") - F.col("FirstClick")).cast("long").alias("TimeDiff_FCnLC"),
        F.coalesce(F.col("ClickCount") == 1, F.lit(False)).cast("int").alias("IsSingleClick"),
        (F.col("ConfidenceLevel") / F.lit(100.0)).alias("ConfidenceLevel_Dec"),
        safe_ratio(F.col("DecisionTime"), F.col("OverallSurveyDT")).alias("DecisionTimeFract"),
    )


def rater_sums(labelled: DataFrame) -> DataFrame:
    """Per rater and version, the sums, counts and extremes that rater statistics are made of."""
    return labelled.groupBy("ByWho", "SurveyVersion").agg(
        F.sum("DecisionTime").alias("s_dt"), F.count("DecisionTime").alias("c_dt"),
        F.sum("ConfidenceLevel").alias("s_cl"), F.count("ConfidenceLevel").alias("c_cl"),
        F.min("DecisionTime").alias("dt_min"), F.max("DecisionTime").alias("dt_max"),
        F.min("ConfidenceLevel").alias("cl_min"), F.max("ConfidenceLevel").alias("cl_max"),
        F.count_if((F.col("vote01") == 1) & (F.col("gold01") == 1)).alias("cy"),
        F.count_if((F.col("vote01") == 0) & (F.col("gold01") == 0)).alias("cn"))


def rater_stats(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Rater statistics per ``keys`` from rows of :func:`rater_sums`."""
    agg = sums.where(F.col("ByWho").isNotNull()).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("s_dt", "c_dt", "s_cl", "c_cl", "cy", "cn")],
        *[F.min(c).alias(c) for c in ("dt_min", "cl_min")], *[F.max(c).alias(c) for c in ("dt_max", "cl_max")])
    return agg.select(
        *keys,
        (F.col("s_dt") / F.nullif(F.col("c_dt"), F.lit(0))).cast("double").alias("MIDT"),
        (F.col("s_cl") / F.nullif(F.col("c_cl"), F.lit(0))).cast("double").alias("MICL"),
        F.col("dt_min").cast("long").alias("dt_min"), F.col("dt_max").cast("long").alias("dt_max"),
        F.col("cl_min").cast("int").alias("cl_min"), F.col("cl_max").cast("int").alias("cl_max"),
        F.col("cy").cast("double").alias("NoCY"), F.col("cn").cast("double").alias("NoCN"),
        (F.col("cy") - F.col("cn")).cast("double").alias("Diff_CAns"))


def fold_user_stats(labelled: DataFrame, folds: list[int]) -> DataFrame:
    """Per fold and rater, train-only timing / confidence / correctness stats."""
    fold = F.explode(train_folds_of(F.col("SurveyVersion"), folds).cast("array<int>")).alias("fold")
    return rater_stats(rater_sums(labelled).select("*", fold), ["fold", "ByWho"])


def add_rater_week(week: dt.date, labelled: DataFrame, path: str) -> None:
    """Store one week's rater sums in the table at ``path``; a repeated week replaces itself."""
    replace_parts(rater_sums(labelled).withColumn("week", F.lit(week)), path, "week")


def weekly_rater_stats(stored: DataFrame) -> DataFrame:
    """:func:`fold_user_stats` as they stood after every week, from stored weekly sums alone.

    A version is a fold from the week of its first labelled response on.
    """
    since = stored.groupBy("SurveyVersion").agg(F.min("week").alias("week")).collect()  # a row per version
    weeks = F.array(*[F.lit(r[0]) for r in stored.select("week").distinct().collect()])
    folds = F.array(*[F.struct(F.lit(r["SurveyVersion"]).cast("int").alias("fold"), F.lit(r["week"]).alias("since"))
                      for r in since if r["SurveyVersion"] is not None])
    later = stored.withColumn("week", F.explode(F.filter(weeks, lambda w: w >= F.col("week"))))
    known = F.filter(folds, lambda f: (f["since"] <= F.col("week")) & ~f["fold"].eqNullSafe(F.col("SurveyVersion")))
    return rater_stats(later.select("*", F.explode(F.transform(known, lambda f: f["fold"])).alias("fold")),
                       ["week", "fold", "ByWho"])


def question_train_stats(labelled: DataFrame) -> DataFrame:
    """Per question timing / confidence stats and the majority vote.

    A question lives in one version, so these values only ever reach train
    rows of other folds; test rows of its own version get null.
    """
    rows = keyed(labelled)
    agg = rows.groupBy(*QUESTION_KEY).agg(
        F.avg("DecisionTime").alias("MEDT"), F.avg("ConfidenceLevel").alias("MECL"),
        F.min("DecisionTime").cast("long").alias("dt_min"), F.max("DecisionTime").cast("long").alias("dt_max"),
        F.min("ConfidenceLevel").cast("int").alias("cl_min"), F.max("ConfidenceLevel").cast("int").alias("cl_max"),
        F.avg("vote01").alias("_mv"))
    maj = (F.when(F.col("_mv") > 0.5, F.lit(1.0)).when(F.col("_mv") < 0.5, F.lit(0.0))
           .otherwise(F.lit(0.5)))
    return agg.select(*QUESTION_KEY, F.col("MEDT").cast("double").alias("MEDT"),
                      F.col("MECL").cast("double").alias("MECL"),
                      "dt_min", "dt_max", "cl_min", "cl_max", maj.alias("Majority"))


def fold_minmax(labelled_base: DataFrame, folds: list[int]) -> DataFrame:
    """Per fold: train extremes of DecisionTimeFract and ExplanationsLen."""
    part = labelled_base.groupBy("SurveyVersion").agg(
        F.min("DecisionTimeFract").alias("dtf_min"), F.max("DecisionTimeFract").alias("dtf_max"),
        F.min("ExplanationsLen").alias("exp_min"), F.max("ExplanationsLen").alias("exp_max"))
    per_fold = part.select("*", F.explode(train_folds_of(F.col("SurveyVersion"), folds)).alias("fold"))
    return per_fold.groupBy(F.col("fold").cast("int").alias("fold")).agg(
        F.min("dtf_min").cast("double").alias("dtf_min"), F.max("dtf_max").cast("double").alias("dtf_max"),
        F.min("exp_min").cast("long").alias("exp_min"), F.max("exp_max").cast("long").alias("exp_max"))


def fold_features(responses: DataFrame, profiles: DataFrame, folds: list[int] | None = None) -> DataFrame:
    """The 33-column per-response feature table for every fold and side.

    Columns: fold, side, response_id, ByWho, SurveyVersion, QuestionNum, the
    features of ``PERUSER_FEATURES`` and ``y`` (mapped gold). Rater stats come
    from the fold's train rows; question stats only reach train rows.
    """
    # rater, question, min-max and row branches all read the labelled rows:
    # write what they need once to the shared checkpoint folder instead of scanning
    # and de-duplicating the response log once per branch
    shared_root(responses.sparkSession)
    labelled = response_base_features(labelled_responses(responses)).select(*RESPONSE_INPUTS).checkpoint()
    if folds is None:
        folds = fold_ids(plan_folds(labelled))
    # everything known of a rater or a question is joined while a response is still one
    # row; its copies for the folds are made last and never shuffled
    users = fold_user_stats(labelled, folds)
    per_fold = F.map_from_entries(F.collect_list(F.struct("fold", F.struct(*users.drop("fold", "ByWho").columns))))
    known = profiles.select("ByWho", "Age", "Education", "EngProf", "Major", "ResolutionLen").join(
        users.groupBy("ByWho").agg(per_fold.alias("by_fold")), "ByWho", "full")
    qstats = question_train_stats(labelled).select(
        *QUESTION_KEY, "MEDT", "MECL", F.col("dt_min").alias("q_dt_min"), F.col("dt_max").alias("q_dt_max"),
        F.col("cl_min").alias("q_cl_min"), F.col("cl_max").alias("q_cl_max"), "Majority")
    mm = fold_minmax(labelled, folds)
    x = labelled.join(qstats, QUESTION_KEY, "left").join(known, "ByWho", "left")
    x = x.select("*", F.explode(F.array(*[F.lit(h) for h in folds])).alias("fold"))
    x = x.withColumn("side", F.when(F.col("SurveyVersion").eqNullSafe(F.col("fold")), F.lit("test"))
                     .otherwise(F.lit("train")))
    x = x.withColumn("rater", F.try_element_at("by_fold", F.col("fold"))).drop("by_fold")
    x = x.join(F.broadcast(mm), "fold", "left")
    on_train = F.col("side") == "train"

    def train_only(c: str) -> Column:
        return F.when(on_train, F.col(c))

    return x.select(
        F.col("fold").cast("int").alias("fold"), "side", "response_id", "ByWho", "SurveyVersion", "QuestionNum",
        "LastClick", "IsSingleClick", "ClickCount", "TimeDiff_FCnLC",
        "Browser", "OS", "Age", "Education", "EngProf", "Major", "ResolutionLen",
        "IsExp", "ExplanationsLen",
        minmax_scale(F.col("ExplanationsLen"), F.col("exp_min"), F.col("exp_max")).alias("ExplanationsLen_scaled"),
        F.col("vote01").alias("SurveyAnswer01"),
        "DecisionTime", "OverallSurveyDT", F.col("rater.MIDT"),
        range_scale(F.col("DecisionTime"), F.col("rater.dt_min"), F.col("rater.dt_max")).alias("ISDT"),
        train_only("MEDT").alias("MEDT"),
        F.when(on_train, range_scale(F.col("DecisionTime"), F.col("q_dt_min"), F.col("q_dt_max"))).alias("ESDT"),
        "DecisionTimeFract",
        minmax_scale(F.col("DecisionTimeFract"), F.col("dtf_min"), F.col("dtf_max"))
        .alias("DecisionTimeFract_scaled"),
        "ConfidenceLevel", F.col("rater.MICL"),
        range_scale(F.col("ConfidenceLevel"), F.col("rater.cl_min"), F.col("rater.cl_max")).alias("ISCL"),
        train_only("MECL").alias("MECL"),
        F.when(on_train, range_scale(F.col("ConfidenceLevel"), F.col("q_cl_min"), F.col("q_cl_max"))).alias("ESCL"),
        "ConfidenceLevel_Dec",
        train_only("Majority").alias("Majority"),
        F.coalesce(F.col("rater.NoCY"), F.lit(0.0)).alias("NoCY"),
        F.coalesce(F.col("rater.NoCN"), F.lit(0.0)).alias("NoCN"),
        F.coalesce(F.col("rater.Diff_CAns"), F.lit(0.0)).alias("Diff_CAns"),
        F.col("gold01").cast("int").alias("y"),
    )

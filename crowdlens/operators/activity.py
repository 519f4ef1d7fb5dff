"""Operational views of the survey: arrival lag, timing quantiles, distinct
raters, click traces, the raw export, explanations and domains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.labels import strip_space
from crowdlens.functions.numeric import (
    MICROS_PER_DAY, MICROS_PER_HOUR, utc_day, utc_day_start_micros)
from crowdlens.functions.quantiles import exact_median
from crowdlens.sources.tables import QUESTION_KEY, SCORE_COLUMNS, keyed, labelled_responses


def late_arrivals(responses: DataFrame) -> DataFrame:
    """Per UTC submission day: rows, rows arriving more than 24 hours after
    the day closed, and the largest arrival lag in hours."""
    day_close = utc_day_start_micros(F.col("submitted_at")) + F.lit(MICROS_PER_DAY)
    late = F.unix_micros("arrived_at") > day_close + F.lit(MICROS_PER_DAY)
    lag = (F.unix_micros("arrived_at") - F.unix_micros("submitted_at")) / F.lit(float(MICROS_PER_HOUR))
    return responses.groupBy(utc_day(F.col("submitted_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.max(lag).alias("max_lag_hours"))


def approx_time_quantiles(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per question: n, approximate median and 90th percentile of decision
    time (stored values, rank error at most n / accuracy)."""
    rows = keyed(responses).filter(F.col("DecisionTime").isNotNull())
    agg = rows.groupBy(*QUESTION_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("DecisionTime", [0.5, 0.9], accuracy).alias("_q"))
    return agg.select(*QUESTION_KEY, "n", F.col("_q")[0].cast("long").alias("p50"),
                      F.col("_q")[1].cast("long").alias("p90"))


def approx_distinct_raters(judgments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per version and UTC submission day: approximate distinct raters
    (HyperLogLog++, relative standard deviation ``rsd``) and the exact
    number of distinct responses."""
    rows = judgments.filter(F.col("SurveyVersion").isNotNull() & F.col("ByWho").isNotNull()).select(
        "SurveyVersion", utc_day(F.col("submitted_at")).alias("day"), "ByWho", "response_id")
    scope = ["SurveyVersion", "day"]
    # counted apart: one aggregation of both would keep a sketch for every response
    raters = rows.groupBy(*scope).agg(F.approx_count_distinct("ByWho", rsd).alias("n_raters"))
    responses = rows.dropDuplicates([*scope, "response_id"]).groupBy(*scope).agg(
        F.count("response_id").alias("n_responses"))
    return raters.unionByName(responses, allowMissingColumns=True).groupBy(*scope).agg(
        F.sum("n_raters").alias("n_raters"), F.sum("n_responses").alias("n_responses"))


def click_trace_summary(responses: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per response: clicks rebuilt from the event log and whether they agree
    with the count and first / last click times stored on the response."""
    ev = clicks.dropDuplicates(["response_id", "click_seq"])
    summary = ev.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("n_clicks"),
        F.min(F.struct("click_seq", "at_ms"))["at_ms"].alias("first_ms"),
        F.max(F.struct("click_seq", "at_ms"))["at_ms"].alias("last_ms"),
        F.count_distinct("element").alias("n_elements"))
    j = responses.select("response_id", "ClickCount", "FirstClick", "LastClick").join(
        summary, "response_id", "left")
    n = F.coalesce(F.col("n_clicks"), F.lit(0))
    matches = ((n == F.col("ClickCount")) & F.col("first_ms").eqNullSafe(F.col("FirstClick"))
               & F.col("last_ms").eqNullSafe(F.col("LastClick")))
    return j.select("response_id", n.cast("long").alias("n_clicks"),
                    F.col("first_ms").cast("long").alias("first_ms"),
                    F.col("last_ms").cast("long").alias("last_ms"),
                    F.coalesce(F.col("n_elements"), F.lit(0)).cast("long").alias("n_elements"),
                    F.coalesce(matches, F.lit(False)).alias("matches"))


def orphan_clicks(clicks: DataFrame, judgments: DataFrame) -> DataFrame:
    """Click events whose response never arrived: one row per response_id.

    Clicks are aggregated per response first, so the anti-join sees one row
    per page instead of one per click."""
    per = clicks.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"))
    return per.join(judgments.select("response_id"), "response_id", "left_anti")


def version_number(text_col: str) -> F.Column:
    """Version text such as '3', 'V3' or ' v3 ' as an integer (null if not a number)."""
    t = strip_space(F.regexp_replace(strip_space(F.col(text_col)), "^[Vv]", ""))
    return t.try_cast("int")


def explode_survey_export(export: DataFrame) -> DataFrame:
    """One row per answered question of the raw export sessions."""
    rows = export.select("session_id", "ByWho", "version_text", "finished",
                         F.posexplode("answers").alias("position", "a"))
    choice = F.lower(strip_space(F.col("a.choice")))
    vote = (F.when(choice.isin("unionable", "yes"), F.lit(1))
            .when(choice.isin("not unionable", "no"), F.lit(0)))
    secs = strip_space(F.col("a.seconds")).try_cast("decimal(38,12)")
    return rows.select(
        "session_id", F.col("position").cast("int").alias("position"), "ByWho",
        version_number("version_text").alias("SurveyVersion"),
        F.col("a.QuestionNum").alias("QuestionNum"),
        vote.cast("int").alias("vote"),
        strip_space(F.col("a.confidence")).try_cast("int").alias("ConfidenceLevel"),
        F.round(secs * F.lit(1000), 0).try_cast("long").alias("DecisionTime"),
        strip_space(F.col("a.clicks")).try_cast("int").alias("ClickCount"),
        F.col("a.explanation").alias("Explanation"),
        "finished")


def compile_from_export(export: DataFrame, facts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The experiment dataset rebuilt from the raw export: one row per answer.

    ``facts`` holds gold label ``y`` and median scores per question, ``pairs`` the
    names of the compared tables. Every answer stays once, with nulls for what a
    lookup lacks; a question listed twice in ``pairs`` takes its first pair of names.
    """
    names = pairs.groupBy("QuestionNum").agg(F.min(F.struct("left_table", "right_table")).alias("names"))
    rows = explode_survey_export(export).join(facts, QUESTION_KEY, "left").join(names, "QuestionNum", "left")
    return rows.select(
        "session_id", "position", "ByWho", *QUESTION_KEY, F.col("vote").alias("SurveyAnswer"), F.col("y").alias("ActualAnswer"),
        "ConfidenceLevel", "DecisionTime", "ClickCount", "Explanation", "names.left_table", "names.right_table",
        *SCORE_COLUMNS)


def export_reconciliation(export: DataFrame, responses: DataFrame) -> DataFrame:
    """Keys (ByWho, SurveyVersion, QuestionNum) found on only one side of
    the raw export and the compiled responses, with their entry counts.

    Both sides are tagged and counted in a single aggregation (no outer
    join), so null key parts group consistently."""
    exp = (export.filter(F.col("ByWho").isNotNull())
           .select("ByWho", version_number("version_text").alias("SurveyVersion"),
                   F.explode("answers").alias("a"))
           .select("ByWho", "SurveyVersion", F.col("a.QuestionNum").alias("QuestionNum"),
                   F.lit(1).alias("_e"), F.lit(0).alias("_c")))
    comp = (responses.filter(F.col("ByWho").isNotNull() & F.col("SurveyVersion").isNotNull())
            .select("ByWho", "SurveyVersion", "QuestionNum", F.lit(0).alias("_e"), F.lit(1).alias("_c")))
    agg = exp.unionByName(comp).groupBy("ByWho", "SurveyVersion", "QuestionNum").agg(
        F.sum("_e").alias("n_e"), F.sum("_c").alias("n_c"))
    one = agg.filter((F.col("n_e") == 0) | (F.col("n_c") == 0))
    return one.select("ByWho", "SurveyVersion", "QuestionNum",
                      F.when(F.col("n_c") == 0, F.lit("export_only")).otherwise(F.lit("compiled_only"))
                      .alias("side"),
                      F.greatest("n_e", "n_c").cast("long").alias("n"))


def explanation_effect(responses: DataFrame) -> DataFrame:
    """Single-vote accuracy, confidence and median time with and without a
    written explanation, per version."""
    rows = labelled_responses(responses).filter(F.col("SurveyVersion").isNotNull())
    rows = rows.withColumn(
        "has_explanation", F.coalesce(strip_space(F.col("Explanation")) != F.lit(""), F.lit(False)))
    correct = F.coalesce(F.col("vote01") == F.col("gold01"), F.lit(False)).cast("double")
    agg = rows.groupBy("SurveyVersion", "has_explanation").agg(
        F.count(F.lit(1)).alias("n"), F.avg(correct).alias("accuracy"),
        F.avg("ConfidenceLevel").alias("mean_confidence"))
    med = exact_median(rows, ["SurveyVersion", "has_explanation"], "DecisionTime", "median_time",
                       few_groups=True)
    return agg.join(med, ["SurveyVersion", "has_explanation"], "left").select(
        "SurveyVersion", "has_explanation", "n", "accuracy", "mean_confidence", "median_time")


def domain_crowd_accuracy(majority: DataFrame, pairs: DataFrame) -> DataFrame:
    """Crowd-majority accuracy and mean vote entropy per domain and version."""
    dom = pairs.select("QuestionNum", "domain")
    j = majority.join(dom, "QuestionNum", "left").withColumn(
        "domain", F.coalesce(F.col("domain"), F.lit("unknown")))
    return j.groupBy("domain", "SurveyVersion").agg(
        F.count(F.lit(1)).alias("n_questions"),
        F.avg((F.col("label") == F.col("y")).cast("double")).alias("accuracy"),
        F.avg("vote_entropy").alias("mean_entropy"))


"""Named jobs over a folder of survey tables.

Each job takes a session and the folder holding ``judgments.parquet`` (and
the other survey tables) and returns a DataFrame; jobs that also write
tables put them in a fresh folder under the session's shared root.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.functions.labels import to01_with_fallback, unmapped_share
from crowdlens.functions.metrics import COUNT_KEYS, to_long, with_metrics
from crowdlens.operators import (
    activity, agreement, crowd, crowd_size, difficulty, evaluation, folds, knn, learners, practice, prepare, raters, summaries)
from crowdlens.plans import crowd_reports, reports, scenarios
from crowdlens.session import new_output_dir
from crowdlens.sources import compile as comp
from crowdlens.sources import lasting
from crowdlens.streaming import activity as stream_activity
from crowdlens.streaming import compiled as stream_compiled
from crowdlens.streaming import feed as stream_feed
from crowdlens.streaming import votes as stream_votes
from crowdlens.sources.tables import (
    QUESTION_KEY, SCORE_COLUMNS, distinct_responses, labelled_responses, latest_profiles, load_responses, read_table)


def _responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_responses(spark, sf_dir)


# ---------------------------------------------------------------- sources

def compile_responses(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Compiled response table: one row per delivered response, written in place of an earlier ``table``."""
    return comp.compile_responses(spark, read_table(spark, sf_dir, "judgments"),
                                  table or new_output_dir(spark, "compiled_responses"))


def quarantine_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Responses no experiment can use, with the first failing check."""
    out = new_output_dir(spark, "quarantine")
    q, _ = comp.split_quarantine(spark, _responses(spark, sf_dir), f"{out}/quarantine", f"{out}/usable")
    return q


def latest_rater_profiles(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Rater dimension after merging the profile feed into ``table`` (latest profile wins)."""
    feed, table = read_table(spark, sf_dir, "raters"), table or new_output_dir(spark, "rater_dimension")
    lasting.merge_into(table, feed, ["ByWho"], comp.profile_order(), ["ByWho"], load=sf_dir)
    return spark.read.parquet(table).select(*feed.columns)


def latest_answers(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Final answer per rater and question after merging all responses into ``table``."""
    feed, table = read_table(spark, sf_dir, "judgments"), table or new_output_dir(spark, "final_answers")
    lasting.merge_into(table, feed.select(*comp.ANSWER_COLUMNS), comp.ANSWER_KEY, comp.answer_order(),
                       ["SurveyVersion", "QuestionNum"], load=sf_dir)
    return spark.read.parquet(table).select(*comp.ANSWER_COLUMNS)


def merge_weekly_answers(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """What each weekly load changed in the lasting table of final answers in ``folder``."""
    folder = folder or new_output_dir(spark, "weekly_answers")
    for week, rows in lasting.weekly_loads(read_table(spark, sf_dir, "judgments")):
        lasting.load_answers(week, rows, folder)
    return lasting.load_log(spark, folder)


def weekly_rater_stats(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Rater statistics per fold as they stood after each weekly load into ``table``."""
    table = table or new_output_dir(spark, "rater_weeks")
    for week, rows in lasting.weekly_loads(read_table(spark, sf_dir, "judgments")):
        folds.add_rater_week(week, labelled_responses(distinct_responses(rows)), table)
    return folds.weekly_rater_stats(spark.read.parquet(table))


def compile_from_export(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """The experiment dataset rebuilt from the raw survey export, written to ``table``."""
    table = table or new_output_dir(spark, "compiled_from_export")
    comp.write_table(activity.compile_from_export(
        read_table(spark, sf_dir, "survey_export"), crowd.question_facts(_responses(spark, sf_dir)),
        read_table(spark, sf_dir, "table_pairs")), table)
    return spark.read.parquet(table)


def enrich_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Responses with the rater's latest profile and table-pair facts."""
    prof = latest_profiles(read_table(spark, sf_dir, "raters")).select(
        "ByWho", "Age", "Education", "EngProf", "Major", "ResolutionLen")
    pairs = read_table(spark, sf_dir, "table_pairs").select("QuestionNum", "domain", "left_rows", "right_rows")
    r = _responses(spark, sf_dir).select("response_id", "ByWho", "QuestionNum")
    return (r.join(prof, "ByWho", "left").join(pairs, "QuestionNum", "left")
            .select("response_id", "ByWho", "QuestionNum", "Age", "Education", "EngProf", "Major",
                    "ResolutionLen", "domain", "left_rows", "right_rows"))


def response_base_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return folds.response_base_features(_responses(spark, sf_dir)).select(
        "response_id", "IsExp", "ExplanationsLen", "TimeDiff_FCnLC", "IsSingleClick",
        "ConfidenceLevel_Dec", "DecisionTimeFract")


def explode_survey_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    return activity.explode_survey_export(read_table(spark, sf_dir, "survey_export"))


def export_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    return activity.export_reconciliation(read_table(spark, sf_dir, "survey_export"), _responses(spark, sf_dir))


def click_trace_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return activity.click_trace_summary(_responses(spark, sf_dir), read_table(spark, sf_dir, "click_events"))


def orphan_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return activity.orphan_clicks(read_table(spark, sf_dir, "click_events"), read_table(spark, sf_dir, "judgments"))


def late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return activity.late_arrivals(_responses(spark, sf_dir))


def approx_question_time_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return activity.approx_time_quantiles(_responses(spark, sf_dir))


def approx_distinct_raters(spark: SparkSession, sf_dir: str) -> DataFrame:
    return activity.approx_distinct_raters(read_table(spark, sf_dir, "judgments"))


def rolling_week_activity(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Raters and their times in every seven days, from the daily summaries kept in ``table``."""
    table = table or new_output_dir(spark, "daily_summaries")
    summaries.store_days(_responses(spark, sf_dir), table)
    return summaries.rolling_activity(spark.read.parquet(table))


# ---------------------------------------------------------------- labels

def label_normalise(spark: SparkSession, sf_dir: str) -> DataFrame:
    """vote01 / gold01 per response, with the per-column numeric fallback."""
    r = _responses(spark, sf_dir)
    share = unmapped_share(r, ["SurveyAnswer", "ActualAnswer"])
    return r.select("response_id",
                    to01_with_fallback("SurveyAnswer", share["SurveyAnswer"]).alias("vote01"),
                    to01_with_fallback("ActualAnswer", share["ActualAnswer"]).alias("gold01"))


def valid_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Responses with a mapped gold; fails when there is none."""
    out = labelled_responses(_responses(spark, sf_dir)).select(
        "response_id", F.col("gold01").cast("int").alias("gold01"))
    if out.isEmpty():
        raise ValueError("no response has a gold answer that maps to a label")
    return out


def distinct_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = folds.version_counts(labelled_responses(_responses(spark, sf_dir)))
    if out.isEmpty():
        raise ValueError("no labelled response has a survey version")
    return out


# ---------------------------------------------------------------- questions

def crowd_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return crowd.crowd_features(_responses(spark, sf_dir))


def crowd_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    return crowd.crowd_gold(_responses(spark, sf_dir))


def gold_mode_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    return crowd.gold_mode_raw(_responses(spark, sf_dir)).select(
        *QUESTION_KEY, "gold_text", F.col("y").cast("int").alias("y"))


def question_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return crowd.question_scores(_responses(spark, sf_dir))


def first_score_per_question(spark: SparkSession, sf_dir: str) -> DataFrame:
    return crowd.first_scores(_responses(spark, sf_dir))


def first_non_blank_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    return crowd.first_non_blank(_responses(spark, sf_dir))


def score_question_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return crowd.score_question_table(_responses(spark, sf_dir))


# ---------------------------------------------------------------- folds

def _labelled_and_folds(spark: SparkSession, sf_dir: str):
    lab = labelled_responses(_responses(spark, sf_dir))
    return lab, folds.fold_ids(folds.plan_folds(lab))


def lovo_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    lab, ids = _labelled_and_folds(spark, sf_dir)
    return folds.lovo_assignments(lab, ids)


def fold_user_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    lab, ids = _labelled_and_folds(spark, sf_dir)
    return folds.fold_user_stats(lab, ids)


def question_train_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    return folds.question_train_stats(labelled_responses(_responses(spark, sf_dir)))


def fold_minmax(spark: SparkSession, sf_dir: str) -> DataFrame:
    lab, ids = _labelled_and_folds(spark, sf_dir)
    return folds.fold_minmax(folds.response_base_features(lab), ids)


def fold_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    prof = latest_profiles(read_table(spark, sf_dir, "raters"))
    return folds.fold_features(_responses(spark, sf_dir), prof)


def _question_rows_and_folds(spark: SparkSession, sf_dir: str):
    q = crowd.crowd_features(_responses(spark, sf_dir))
    ids = sorted(r[0] for r in q.select("SurveyVersion").distinct().collect())
    return q, ids


def fold_impute_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    q, ids = _question_rows_and_folds(spark, sf_dir)
    return prepare.fold_medians(q, prepare.CROWD_SCALED, ids)


def fold_scaler(spark: SparkSession, sf_dir: str) -> DataFrame:
    q, ids = _question_rows_and_folds(spark, sf_dir)
    return prepare.fold_scaler(q, prepare.CROWD_SCALED, ids)


CATEGORY_FIELDS = ["Browser", "OS", "Education", "Major"]


def _category_rows(spark: SparkSession, sf_dir: str):
    lab, ids = _labelled_and_folds(spark, sf_dir)
    prof = latest_profiles(read_table(spark, sf_dir, "raters")).select("ByWho", "Education", "Major")
    return lab.select("SurveyVersion", "ByWho", "Browser", "OS").join(prof, "ByWho", "left"), ids


def fold_category_modes(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows, ids = _category_rows(spark, sf_dir)
    return prepare.fold_category_modes(rows, CATEGORY_FIELDS, ids)


def fold_category_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows, ids = _category_rows(spark, sf_dir)
    return prepare.fold_category_vocabulary(rows, CATEGORY_FIELDS, ids)


FEATURE_KIND_EXCLUDED = ["response_id", "QuestionNum", "SurveyVersion", "ByWho", "ActualAnswer",
                         "submitted_at", "arrived_at"]


def feature_kinds(spark: SparkSession, sf_dir: str) -> DataFrame:
    r = _responses(spark, sf_dir)
    cands = [c for c in r.columns if c not in FEATURE_KIND_EXCLUDED]
    return prepare.feature_kinds(r, cands)


# ---------------------------------------------------------------- metrics

def _majority(spark: SparkSession, sf_dir: str) -> DataFrame:
    return crowd.majority_predictions(_responses(spark, sf_dir))


def confusion_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluation.confusion_counts(_majority(spark, sf_dir))


def classification_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluation.classification_metrics_long(_majority(spark, sf_dir))


def crowd_majority_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluation.majority_metrics_wide(_majority(spark, sf_dir))


def _single_vote(spark: SparkSession, sf_dir: str) -> DataFrame:
    lab = labelled_responses(_responses(spark, sf_dir))
    return lab.select("SurveyVersion", F.coalesce(F.col("vote01"), F.lit(0)).alias("label"),
                      F.col("gold01").alias("y"))


def single_human_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluation.classification_metrics_long(_single_vote(spark, sf_dir))


def fold_macro_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluation.fold_macro_metrics(_single_vote(spark, sf_dir))


def score_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    scored = crowd.scored_truth(_responses(spark, sf_dir))
    long = scored.select(*QUESTION_KEY, "y", F.explode(F.array(*[
        F.struct(F.lit(c).alias("score"), F.col(c).alias("value")) for c in SCORE_COLUMNS])).alias("sv"))
    long = long.select(*QUESTION_KEY, "y", "sv.score", "sv.value").filter(F.col("value").isNotNull())
    exploded = long.select("score", "value", "y",
                           F.explode(evaluation.overall_and_version(F.col("SurveyVersion"))).alias("_s"))
    exploded = exploded.select("score", F.col("_s.scope").alias("scope"), F.col("_s.version").alias("version"),
                               "value", "y")
    return evaluation.exact_auc(exploded, ["score", "scope", "version"], score="value", truth="y")


def behaviour_signal_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which behaviour gives a right answer away: the exact AUC of each signal."""
    return evaluation.behaviour_signal_auc(folds.response_base_features(labelled_responses(_responses(spark, sf_dir))))


# ---------------------------------------------------------------- raters

def rater_vote_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    return raters.rater_vote_accuracy(_responses(spark, sf_dir)).select("ByWho", "n_rows", "accuracy")


def top_raters(spark: SparkSession, sf_dir: str) -> DataFrame:
    return raters.top_raters(_responses(spark, sf_dir))


def rater_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    return raters.rater_calibration(_responses(spark, sf_dir))


def rater_resolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    return raters.rater_resolution(_responses(spark, sf_dir))


def rater_version_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    r = _responses(spark, sf_dir)
    present = r.filter(F.col("ByWho").isNotNull() & F.col("SurveyVersion").isNotNull())
    versions = sorted(x[0] for x in present.select("SurveyVersion").distinct().collect())
    return raters.rater_version_overlap(r, versions)


def cohort_question_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crowd-majority metrics on questions answered by the ten best raters."""
    r = _responses(spark, sf_dir)
    preds = crowd.majority_predictions(r)
    cohort = raters.top_raters(r)
    touched = raters.cohort_questions(r, cohort)
    sub = preds.join(touched, QUESTION_KEY, "left_semi")
    counts = evaluation.scoped_counts(sub)
    versions = preds.select(F.lit("version").alias("scope"), F.col("SurveyVersion").alias("version")).distinct()
    scopes = versions.unionByName(
        r.sparkSession.createDataFrame([("overall", None)], "scope string, version int"))
    cond = (scopes["scope"] == counts["scope"]) & scopes["version"].eqNullSafe(counts["version"])
    full = scopes.join(counts, cond, "left").select(scopes["scope"], scopes["version"], *COUNT_KEYS)
    wide = with_metrics(full, ["accuracy", "f1_macro"])
    return to_long(wide, ["scope", "version"], ["accuracy", "f1_macro", *COUNT_KEYS])


def domain_crowd_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    return activity.domain_crowd_accuracy(_majority(spark, sf_dir), read_table(spark, sf_dir, "table_pairs"))


def rater_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Krippendorff's alpha of the raters' final votes, overall and per version."""
    return agreement.rater_agreement(read_table(spark, sf_dir, "judgments"))


def crowd_truth_em(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Each question's answer from votes alone; the raters' reliability is written to ``table``."""
    questions, reliability = agreement.crowd_truth(_responses(spark, sf_dir))
    comp.write_table(reliability, table or new_output_dir(spark, "rater_reliability"))
    return questions


def explanation_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    return activity.explanation_effect(_responses(spark, sf_dir))


def crowd_size_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How accurate the majority of k people is to be expected, for every k."""
    return crowd_size.crowd_size_curve(_majority(spark, sf_dir))


def question_difficulty(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Chance of an average rater to judge each question rightly; the raters' abilities are written to ``table``."""
    questions, abilities = difficulty.question_difficulty(_responses(spark, sf_dir))
    comp.write_table(abilities, table or new_output_dir(spark, "rater_abilities"))
    return questions


def practice_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether raters improve or tire the more they answer."""
    return practice.practice_effect(_responses(spark, sf_dir))


# ---------------------------------------------------------------- reports

def _fixed(spark: SparkSession, sf_dir: str):
    r = _responses(spark, sf_dir)
    preds, spec = crowd_reports.fixed_run(r)
    return r, preds, spec


def _fixed_every_version(spark: SparkSession, sf_dir: str):
    """Predictions and a run that reports all survey versions, present or not."""
    _, preds, spec = _fixed(spark, sf_dir)
    return preds, replace(spec, versions=sorted({*SURVEY_VERSIONS, *spec.versions}))


def metrics_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All metrics of both fixed predictors at every scope, written."""
    _, preds, spec = _fixed(spark, sf_dir)
    long = reports.metrics_long(reports.metrics_wide_rows(preds, spec))
    out = new_output_dir(spark, "metrics_long")
    comp.write_table(long, out)
    return spark.read.parquet(out)


SURVEY_VERSIONS = (1, 2, 3, 4)
WIDE_FILLED_COLUMNS = ["overall_accuracy", "ver1_accuracy", "ver2_accuracy", "ver3_accuracy", "ver4_accuracy",
                       "top10_overall_accuracy"]


def metrics_wide_filled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Wide metric table as text ('' for missing), written as CSV with header."""
    preds, spec = _fixed_every_version(spark, sf_dir)
    wide = reports.metrics_wide(reports.metrics_long(reports.metrics_wide_rows(preds, spec)), spec)
    filled = reports.metrics_wide_filled(wide)
    out = new_output_dir(spark, "metrics_wide_filled")
    filled.coalesce(1).write.mode("overwrite").option("header", True).csv(out)
    return filled.select("model", "setup", *WIDE_FILLED_COLUMNS)


def ablation_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, preds, spec = _fixed(spark, sf_dir)
    return reports.ablation_table(reports.metrics_wide_rows(preds, spec), spec)


def best_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    preds, spec = _fixed_every_version(spark, sf_dir)
    rows = reports.metrics_wide_rows(preds, spec)
    wide = reports.metrics_wide(reports.metrics_long(rows), spec)
    return reports.best_report(wide, rows, spec, WIDE_FILLED_COLUMNS)


def best_report_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    preds, spec = _fixed_every_version(spark, sf_dir)
    return reports.best_report_long(reports.metrics_wide_rows(preds, spec), spec)


def run_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    r, preds, spec = _fixed(spark, sf_dir)
    n_q = preds.filter(F.col("model") == spec.models[0]).count()
    return crowd_reports.run_manifest(spark, r, spec, n_q, new_output_dir(spark, "crowd_run"))


def write_predictions(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Predictions of both fixed predictors, in place of the same models and setups in ``table``."""
    _, preds, _ = _fixed(spark, sf_dir)
    return crowd_reports.write_predictions(spark, preds, table or new_output_dir(spark, "predictions"))


# ---------------------------------------------------------------- neighbours

def question_folds(q: DataFrame) -> list[int]:
    """Versions of question rows; a fold needs questions on both sides."""
    ids = sorted(r[0] for r in q.select("SurveyVersion").distinct().collect())
    if len(ids) < 2:
        raise ValueError("leave-one-version-out needs questions from at least two versions")
    return ids


def knn_vote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact 7-NN vote of held-out questions on (n_yes, n_no)."""
    cf = crowd.crowd_features(_responses(spark, sf_dir))
    ids = question_folds(cf)
    rows = cf.select(*QUESTION_KEY, F.array("n_yes", "n_no").alias("x"), F.col("y").alias("lab"))
    votes = knn.knn_vote_folds(rows, ids, QUESTION_KEY)
    return votes.join(cf.select(*QUESTION_KEY, "y"), QUESTION_KEY, "inner").select(
        *QUESTION_KEY, "holdout_version", "proba", "label", "y")


# ---------------------------------------------------------------- learners

def _crowd_learner(spark: SparkSession, sf_dir: str, model: str) -> DataFrame:
    cf = crowd.crowd_features(_responses(spark, sf_dir))
    ids = question_folds(cf)
    pred = learners.lovo_predict(cf, QUESTION_KEY, ids, crowd.CROWD_FEATURES, [], model)
    return pred.join(cf.select(*QUESTION_KEY, "y"), QUESTION_KEY, "inner").select(
        *QUESTION_KEY, "holdout_version", "proba", "label", "y")


def lovo_logistic_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """L2 logistic regression per fold on filled, standardised crowd features."""
    return _crowd_learner(spark, sf_dir, "lr")


def lovo_random_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """400-tree random forest per fold on median-filled crowd features."""
    return _crowd_learner(spark, sf_dir, "rf")


def lovo_gradient_boosting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """500-round gradient-boosted trees per fold on median-filled crowd features."""
    return _crowd_learner(spark, sf_dir, "gbt")


def knn_vote_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """7-NN vote on filled, standardised crowd features; the neighbours are exact."""
    return _crowd_learner(spark, sf_dir, "knn")


# ---------------------------------------------------------------- experiments

def _question_scenario(spark: SparkSession, sf_dir: str, name: str):
    return scenarios.run_question_scenario(spark, _responses(spark, sf_dir), name,
                                           new_output_dir(spark, f"scenario_{name}"))


def scenario_crowd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crowd-aggregate experiment: four learners per fold on crowd features."""
    res = _question_scenario(spark, sf_dir, "crowd")
    return res.predictions.select("model", "setup", *QUESTION_KEY, "holdout_version", "label", "gold")


def scenario_crowd_tus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crowd features plus first non-null algorithm scores, four learners per fold."""
    res = _question_scenario(spark, sf_dir, "crowd_tus")
    return res.predictions.select("model", "setup", *QUESTION_KEY, "holdout_version", "label", "gold")


def scenario_score_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score-only baseline: median scores and raw-mode gold, four learners per fold."""
    res = _question_scenario(spark, sf_dir, "score_baseline")
    return res.predictions.select("model", "setup", *QUESTION_KEY, "holdout_version", "label", "gold", "proba")


def crowd_group_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crowd experiment under the group plan: all groups together, each of
    the vote, confidence, time and click groups left out, and each alone,
    with logistic regression, the 7-NN vote and the forest (boosting can be
    added through ``scenarios.run_question_scenario``). Returns the
    ablation table: one row per setup and model with its features and
    overall metrics."""
    res = scenarios.run_question_scenario(spark, _responses(spark, sf_dir), "crowd",
                                          new_output_dir(spark, "crowd_group_ablation"),
                                          models=["lr", "knn", "rf"], ablation_mode="groups")
    return spark.read.parquet(f"{res.outdir}/ablation_table")


def _response_scenario(spark: SparkSession, sf_dir: str, name: str, models: tuple[str, ...] = tuple(learners.MODELS)):
    return scenarios.run_response_scenario(spark, _responses(spark, sf_dir), read_table(spark, sf_dir, "raters"),
                                           name, new_output_dir(spark, f"scenario_{name}"), models)


def scenario_peruser(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-response experiment on leakage-safe features, four learners per fold."""
    res = _response_scenario(spark, sf_dir, "peruser")
    return res.predictions.select("model", "setup", "holdout_version", "response_id", "label", "gold", "proba")


def scenario_peruser_tus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-response experiment with algorithm scores added, rater cohort metrics."""
    res = _response_scenario(spark, sf_dir, "peruser_tus")
    return res.predictions.select("model", "setup", "holdout_version", "response_id", "ByWho", "label", "gold",
                                  "proba")


def cohort_response_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Metrics on responses of the ten raters that a per-response logistic regression predicts best."""
    res = _response_scenario(spark, sf_dir, "peruser_tus", ("lr",))
    long = spark.read.parquet(f"{res.outdir}/metrics_long")
    return long.filter(F.col("scope").startswith("top10"))


# ---------------------------------------------------------------- streams

FILES_PER_BATCH = 256


def _feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The judgments table of the folder, read as a stream."""
    return stream_feed.read_table_feed(spark, sf_dir, "judgments", max_files_per_trigger=FILES_PER_BATCH)


def stream_compile_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compiled table after streaming the whole feed (one row per response)."""
    out = new_output_dir(spark, "stream_compiled")
    stream_compiled.compile_feed(_feed(spark, sf_dir), f"{out}/table", f"{out}/checkpoint")
    return stream_compiled.read_compiled(spark, f"{out}/table")


def stream_question_votes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-question vote counts after streaming the whole feed."""
    out = new_output_dir(spark, "stream_votes")
    stream_votes.update_question_votes(_feed(spark, sf_dir), f"{out}/changes", f"{out}/checkpoint")
    return stream_votes.current_question_votes(spark, f"{out}/changes")


def stream_daily_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Responses and raters per submission day after streaming the whole feed
    (closed days from the stream, the last open days closed at the end)."""
    out = new_output_dir(spark, "stream_daily_activity")
    stream_activity.emit_closed_days(_feed(spark, sf_dir), out, f"{out}/checkpoint")
    stream_activity.close_open_days(spark, read_table(spark, sf_dir, "judgments"), out)
    return stream_activity.read_daily_activity(spark, out)

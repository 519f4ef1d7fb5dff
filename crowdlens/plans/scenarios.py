"""The five experiments: learners under leave-one-version-out, with reports.

* crowd          -- question rows of crowd features.
* crowd_tus      -- crowd features plus the first non-null algorithm scores.
* score_baseline -- median algorithm scores with raw-mode gold.
* peruser        -- one row per response with leakage-safe rater, question
                    and behaviour features (features differ per fold).
* peruser_tus    -- per-response features plus the algorithm scores, with a
                    cohort of raters chosen by prediction accuracy.

Each run writes its predictions as one table partitioned by model and
setup, then reads it back, so every report is computed from the written
table (the learners never run twice). Report tables land next to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.operators import crowd, folds as folds_mod, learners, raters
from crowdlens.plans import ablation, reports
from crowdlens.sources.compile import write_table
from crowdlens.sources.tables import QUESTION_KEY, SCORE_COLUMNS, labelled_responses, latest_profiles

QUESTION_TAGS = {"crowd": ("S5", "S5_crowdagg"), "crowd_tus": ("S6", "S6_crowdtus"),
                 "score_baseline": ("S2", "S2_tus")}
RESPONSE_TAGS = {"peruser": ("S3", "S3_peruser"), "peruser_tus": ("S4", "S4_peruser_tus")}


@dataclass
class ScenarioResult:
    predictions: DataFrame
    outdir: str
    spec: reports.RunSpec


def _question_folds(q: DataFrame) -> list[int]:
    ids = sorted(r[0] for r in q.select("SurveyVersion").distinct().collect())
    if len(ids) < 2:
        raise ValueError("leave-one-version-out needs questions from at least two versions")
    return ids


def _predict_all(rows: DataFrame, keys: list[str], fold_ids: list[int], num: list[str], cat: list[str],
                 models: list[str], params: learners.LearnerParams, version: str | None,
                 setups: list[ablation.Setup], scale_trees: bool) -> DataFrame:
    """Every setup x model x fold, from at most two prepared designs."""
    variants = {learners.scales_features(m) or scale_trees for m in models}
    designs = {v: learners.lovo_design(rows, keys, fold_ids, num, cat, v, version) for v in variants}
    fits = [learners.Fit(s.name, m, h, tuple(c for c in num if c in s.features),
                         tuple(c for c in cat if c in s.features))
            for s in setups for m in models for h in fold_ids]
    return learners.predict_fits(designs, keys, fits, params, scale_trees)


def _spec(models, setups: list[ablation.Setup], fold_ids: list[int], mode: str) -> reports.RunSpec:
    return reports.RunSpec(models=list(models), setups=[s.name for s in setups], versions=fold_ids,
                           features={(s.name, "*"): list(s.features) for s in setups}, ablation=mode)


def _write_reports(spark: SparkSession, preds: DataFrame, spec: reports.RunSpec, outdir: str,
                   with_auc: bool, cohort_table: DataFrame | None, average_folds: bool = False) -> None:
    rows = reports.metrics_wide_rows(preds, spec, with_auc=with_auc)
    if average_folds:
        rows = reports.fold_averaged(rows)
    write_table(rows, f"{outdir}/metrics_rows")
    rows = spark.read.parquet(f"{outdir}/metrics_rows")
    long = reports.metrics_long(rows)
    write_table(long, f"{outdir}/metrics_long")
    wide = reports.metrics_wide(long, spec)
    write_table(wide, f"{outdir}/metrics_wide")
    reports.metrics_wide_filled(wide).coalesce(1).write.mode("overwrite").option("header", True) \
        .csv(f"{outdir}/metrics_wide_filled")
    write_table(reports.ablation_table(rows, spec), f"{outdir}/ablation_table")
    write_table(reports.best_report(wide, rows, spec), f"{outdir}/best_report")
    write_table(reports.best_report_long(rows, spec), f"{outdir}/best_report_long")
    if cohort_table is not None:
        write_table(cohort_table, f"{outdir}/top10_users")


def _manifest(spark: SparkSession, spec: reports.RunSpec, n_rows: int, n_responses: int, outdir: str,
              scenario: str) -> None:
    m = spark.createDataFrame(
        [(scenario, n_rows, n_responses, spec.versions, spec.models, spec.ablation, outdir)],
        "scenario string, n_rows bigint, n_responses bigint, versions array<int>, models array<string>, "
        "ablation string, outdir string")
    m.coalesce(1).write.mode("overwrite").json(f"{outdir}/run_manifest")


# Feature groups of the crowd-plus-score experiment (group ablations).
CROWD_TUS_GROUPS = {
    "COUNTS": ["n_total", "n_yes", "n_no", "prop_yes", "prop_no"],
    "ENTROPY": ["vote_entropy"],
    "CONF": ["conf_mean", "conf_std", "mean_conf_yes", "mean_conf_no"],
    "TIME": ["time_mean", "time_std"],
    "CLICKS": ["clicks_mean", "clicks_std"],
    "TUS": list(SCORE_COLUMNS),
}
# Experiments whose tree models also read standardised features.
SCALED_TREES = {"score_baseline", "peruser", "peruser_tus"}


def question_rows(responses: DataFrame, scenario: str) -> tuple[DataFrame, list[str], list[str]]:
    """Question table, numeric and categorical features of a question scenario."""
    if scenario == "crowd":
        return crowd.crowd_features(responses), list(crowd.CROWD_FEATURES), []
    if scenario == "crowd_tus":
        return crowd.crowd_tus_table(responses), sorted([*crowd.CROWD_FEATURES, *SCORE_COLUMNS]), []
    if scenario == "score_baseline":
        return crowd.score_question_table(responses), list(SCORE_COLUMNS), []
    raise ValueError(f"unknown question scenario {scenario}")


def question_setups(scenario: str, features: list[str], mode: str) -> list[ablation.Setup]:
    if scenario == "crowd":
        return ablation.question_setups(features, crowd.CROWD_GROUPS, mode)
    if scenario == "crowd_tus":
        return ablation.question_setups(features, CROWD_TUS_GROUPS, mode)
    return ablation.score_setups(features, mode)


def run_question_scenario(spark: SparkSession, responses: DataFrame, scenario: str, outdir: str,
                          models: list[str] = tuple(learners.MODELS),
                          params: learners.LearnerParams = learners.LearnerParams(),
                          ablation_mode: str = "none") -> ScenarioResult:
    """Fit every model on every setup per fold, write predictions and
    reports, return the predictions (model, setup, keys, holdout_version,
    label, gold, proba)."""
    q, num, cat = question_rows(responses, scenario)
    q = q.checkpoint()
    fold_ids = _question_folds(q)
    setups = question_setups(scenario, [*num, *cat], ablation_mode)
    preds = _predict_all(q, QUESTION_KEY, fold_ids, num, cat, list(models), params, "SurveyVersion",
                         setups, scenario in SCALED_TREES)
    preds = preds.join(q.select(*QUESTION_KEY, "y"), QUESTION_KEY, "inner")
    sid, method = QUESTION_TAGS[scenario]
    tagged = reports.with_run_tags(preds, sid, method).select(
        "model", "setup", *QUESTION_KEY, "holdout_version", F.col("label_text").alias("label"), "gold",
        "proba", "scenario_id", "method", "decision_reason")
    write_table(tagged, f"{outdir}/predictions", partition_by=["model", "setup"])
    written = spark.read.parquet(f"{outdir}/predictions")
    base = written.select("model", "setup", *QUESTION_KEY, "holdout_version",
                          (F.col("label") == "Yes").cast("int").alias("label"),
                          (F.col("gold") == "Yes").cast("int").alias("y"), "proba")
    # both are small, and several reports read them
    cohort = raters.top_raters(responses).checkpoint()
    touched = raters.cohort_questions(responses, cohort).withColumn("in_cohort", F.lit(True)).checkpoint()
    flagged = base.join(touched, QUESTION_KEY, "left").withColumn(
        "in_cohort", F.coalesce(F.col("in_cohort"), F.lit(False)))
    spec = _spec(models, setups, fold_ids, ablation_mode)
    # question scenarios score labels only; the score-only baseline also ranks by proba
    _write_reports(spark, flagged, spec, outdir, with_auc=(scenario == "score_baseline"),
                   cohort_table=cohort.select("rank", F.col("ByWho").alias("user"), "accuracy", "n_rows"))
    _manifest(spark, spec, q.count(), responses.select("response_id").distinct().count(), outdir, scenario)
    return ScenarioResult(written, outdir, spec)


def response_rows(responses: DataFrame, raters_df: DataFrame, scenario: str, fold_ids: list[int]):
    """Per-fold response features of a response scenario, and its groups."""
    prof = latest_profiles(raters_df)
    ff = folds_mod.fold_features(responses, prof, fold_ids)
    num = list(folds_mod.PERUSER_NUMERIC)
    cat = list(folds_mod.PERUSER_CATEGORICAL)
    groups = dict(folds_mod.PERUSER_GROUPS)
    if scenario == "peruser_tus":
        scores = responses.select("response_id", "FirstClick", *SCORE_COLUMNS)
        ff = ff.join(scores, "response_id", "left")
        num = [*num, "FirstClick", *SCORE_COLUMNS]
        groups = {"TUS": list(SCORE_COLUMNS), "CLICK": ["FirstClick", *groups["CLICK"]],
                  **{g: cols for g, cols in groups.items() if g != "CLICK"}}
    return ff, num, cat, groups


def run_response_scenario(spark: SparkSession, responses: DataFrame, raters_df: DataFrame, scenario: str,
                          outdir: str, models: list[str] = tuple(learners.MODELS),
                          params: learners.LearnerParams = learners.LearnerParams(),
                          ablation_mode: str = "none") -> ScenarioResult:
    """Per-response experiment: predictions and reports. Overall metrics are
    means over the folds for peruser; for peruser_tus they are pooled, with
    metrics of a rater cohort beside them."""
    lab = labelled_responses(responses)
    fold_ids = folds_mod.fold_ids(folds_mod.plan_folds(lab))
    ff, num, cat, groups = response_rows(responses, raters_df, scenario, fold_ids)
    write_table(ff, f"{outdir}/features")  # a row per response and fold: far smaller than a checkpoint
    ff = spark.read.parquet(f"{outdir}/features")
    keys = ["response_id"]
    features = [*num, *cat] if scenario == "peruser" else sorted([*num, *cat])
    setups = ablation.response_setups(features, groups, ablation_mode,
                                      list(SCORE_COLUMNS) if scenario == "peruser_tus" else [])
    preds = _predict_all(ff, keys, fold_ids, num, cat, list(models), params, None, setups,
                         scenario in SCALED_TREES)
    test_rows = ff.filter(F.col("side") == "test").select(
        "response_id", F.col("fold").alias("holdout_version"), "ByWho", "SurveyVersion", "y")
    preds = preds.join(test_rows, ["response_id", "holdout_version"], "inner")
    sid, method = RESPONSE_TAGS[scenario]
    tagged = reports.with_run_tags(preds, sid, method).select(
        "model", "setup", "holdout_version", "response_id", "ByWho", F.col("label_text").alias("label"),
        "gold", "proba", "scenario_id", "method", "decision_reason")
    write_table(tagged, f"{outdir}/predictions", partition_by=["model", "setup"])
    written = spark.read.parquet(f"{outdir}/predictions")
    base = written.select("model", "setup", "response_id", "ByWho",
                          F.col("holdout_version").alias("SurveyVersion"),
                          (F.col("label") == "Yes").cast("int").alias("label"),
                          (F.col("gold") == "Yes").cast("int").alias("y"), "proba")
    spec = _spec(models, setups, fold_ids, ablation_mode)
    if scenario == "peruser":
        flagged = base.withColumn("in_cohort", F.lit(False))
        _write_reports(spark, flagged, spec, outdir, with_auc=True, cohort_table=None, average_folds=True)
    else:
        top = prediction_top_raters(base)
        write_table(top, f"{outdir}/top10_users")
        cohort = top.select("model", "setup", "ByWho").withColumn("in_cohort", F.lit(True))
        flagged = base.join(cohort, ["model", "setup", "ByWho"], "left").withColumn(
            "in_cohort", F.coalesce(F.col("in_cohort"), F.lit(False)))
        _write_reports(spark, flagged, spec, outdir, with_auc=True, cohort_table=None)
    _manifest(spark, spec, lab.count(), responses.select("response_id").distinct().count(), outdir, scenario)
    return ScenarioResult(written, outdir, spec)


def prediction_top_raters(preds: DataFrame, k: int = 10) -> DataFrame:
    """Per (model, setup): the k raters whose responses the model predicts
    best (accuracy desc, responses desc, rater asc)."""
    acc = preds.filter(F.col("ByWho").isNotNull()).groupBy("model", "setup", "ByWho").agg(
        F.avg((F.col("label") == F.col("y")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("n"))
    ranked = reports.top_of_window(acc, ["model", "setup"],
                                   [F.col("accuracy").desc(), F.col("n").desc(), F.col("ByWho").asc()], k)
    return ranked.select("model", "setup", F.col("rank").cast("int").alias("rank"), "ByWho", "accuracy", "n")

"""Question-level experiment reports for the two fixed predictors.

``majority`` predicts 1 when mapped yes votes exceed half of a question's
responses; ``starnie`` predicts 1 when the question's median Starnie score
exceeds 0.5 (a missing score predicts 0). Neither is fitted, so every
question is scored as a held-out question of its own version and the
whole run is a handful of aggregations and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.operators import crowd, raters
from crowdlens.plans import reports
from crowdlens.session import shared_root
from crowdlens.sources.lasting import replace_parts
from crowdlens.sources.tables import QUESTION_KEY, SCORE_COLUMNS

FIXED_MODELS = ["majority", "starnie"]
FIXED_FEATURES = {("all", "majority"): ["n_yes", "n_no"], ("all", "starnie"): ["Starnie"]}


def fixed_predictions(responses: DataFrame) -> DataFrame:
    """(model, setup, SurveyVersion, QuestionNum, label, y) for both predictors."""
    maj = crowd.majority_predictions(responses)
    starnie = crowd.question_scores(responses).select(*QUESTION_KEY, "Starnie")
    st = maj.select(*QUESTION_KEY, "y").join(starnie, QUESTION_KEY, "left").select(
        *QUESTION_KEY, "y", F.coalesce(F.col("Starnie") > 0.5, F.lit(False)).cast("int").alias("label"))
    a = maj.select(F.lit("majority").alias("model"), *QUESTION_KEY, "label", "y")
    b = st.select(F.lit("starnie").alias("model"), *QUESTION_KEY, "label", "y")
    return a.unionByName(b).withColumn("setup", F.lit("all"))


def with_cohort_flag(preds: DataFrame, responses: DataFrame, k: int = 10) -> DataFrame:
    """Flag predictions on questions answered by the k best raw-vote raters."""
    touched = raters.cohort_questions(responses, raters.top_raters(responses, k))
    return preds.join(touched.withColumn("in_cohort", F.lit(True)), QUESTION_KEY, "left").withColumn(
        "in_cohort", F.coalesce(F.col("in_cohort"), F.lit(False)))


def question_versions(preds: DataFrame) -> list[int]:
    """Survey versions of the scored questions (a handful; one small job)."""
    return sorted(r[0] for r in preds.select("SurveyVersion").distinct().collect())


def fixed_run(responses: DataFrame) -> tuple[DataFrame, reports.RunSpec]:
    """Flagged predictions of both predictors, and what was run.

    The response log is read once: votes, gold, scores and cohort share a written copy of
    the few columns that they need, and every report reads the written predictions.
    """
    shared_root(responses.sparkSession)
    votes = responses.select(*QUESTION_KEY, "ByWho", "SurveyAnswer", "ActualAnswer", *SCORE_COLUMNS).checkpoint()
    preds = with_cohort_flag(fixed_predictions(votes), votes).checkpoint()
    spec = reports.RunSpec(models=FIXED_MODELS, setups=["all"], versions=question_versions(preds),
                           features=FIXED_FEATURES)
    return preds, spec


def prediction_table(preds: DataFrame, scenario_id: str = "S5", method_prefix: str = "S5_crowdagg") -> DataFrame:
    tagged = reports.with_run_tags(preds, scenario_id, method_prefix)
    return tagged.select("model", "setup", *QUESTION_KEY,
                         F.col("SurveyVersion").alias("holdout_version"),
                         F.col("label_text").alias("label"), "gold", "scenario_id", "method", "decision_reason")


def write_predictions(spark: SparkSession, preds: DataFrame, out_path: str) -> DataFrame:
    """Predictions as one table partitioned by model and setup; other models and setups there stay."""
    table = prediction_table(preds)
    replace_parts(table, out_path, ["model", "setup"])
    return spark.read.parquet(out_path).select(*table.columns)


def run_manifest(spark: SparkSession, responses: DataFrame, spec: reports.RunSpec, n_questions: int,
                 outdir: str) -> DataFrame:
    """One row: questions kept, distinct responses, versions, models, mode and
    output folder; written as JSON next to the reports."""
    row = responses.agg(
        F.count_distinct("response_id").alias("n_responses"),
        F.array_sort(F.collect_set(F.col("SurveyVersion"))).alias("versions")).first()
    manifest = spark.createDataFrame(
        [(n_questions, row["n_responses"], list(row["versions"]), list(spec.models), spec.ablation, outdir)],
        "n_questions bigint, n_responses bigint, versions array<int>, models array<string>, "
        "ablation string, outdir string")
    manifest.coalesce(1).write.mode("overwrite").json(f"{outdir}/run_manifest")
    return manifest

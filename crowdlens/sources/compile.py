"""Compiling the response feed into clean tables, and the rules for the latest row of a key.

Tables are written as Parquet. The latest row is found by a ranking window with a
``= 1`` filter, which Spark turns into a per-partition limit before the shuffle.
:mod:`crowdlens.sources.lasting` merges by the same rules into stored tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlens.functions.labels import to01
from crowdlens.sources.tables import REQUIRED_RESPONSE_COLUMNS, distinct_responses, require_columns

COMPILED_COLUMNS = [
    "response_id", "QuestionNum", "SurveyVersion", "ByWho", "SurveyAnswer", "ActualAnswer",
    "ConfidenceLevel", "DecisionTime", "OverallSurveyDT", "ClickCount", "FirstClick", "LastClick",
    "Explanation", "Browser", "OS", "Santos", "Starnie", "D3L", "submitted_at", "arrived_at",
]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the table at ``path``, replacing an earlier version.

    ``path`` must not be a table that ``df`` itself reads from.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def compile_responses(spark: SparkSession, judgments: DataFrame, out_path: str) -> DataFrame:
    """Validate the feed, drop repeated deliveries, write the compiled table.

    Required columns are checked on the schema before any row is read; the
    returned frame is the written table.
    """
    require_columns(judgments, REQUIRED_RESPONSE_COLUMNS)
    cols = [c for c in COMPILED_COLUMNS if c in judgments.columns]
    compiled = distinct_responses(judgments.select(*cols))
    write_table(compiled, out_path)
    return spark.read.parquet(out_path)


def quarantine_reason() -> Column:
    """First failing check of a response, or null when it is usable."""
    key_missing = (F.col("QuestionNum").isNull() | F.col("SurveyVersion").isNull()
                   | F.col("ByWho").isNull())
    return (F.when(key_missing, F.lit("missing_key"))
            .when(~F.col("SurveyVersion").between(1, 4), F.lit("bad_version"))
            .when(to01("ActualAnswer").isNull(), F.lit("bad_gold"))
            .when(to01("SurveyAnswer").isNull(), F.lit("bad_vote"))
            .when(F.coalesce(~F.col("ConfidenceLevel").between(0, 100), F.lit(False)),
                  F.lit("bad_confidence"))
            .when(F.coalesce(F.col("DecisionTime") < 0, F.lit(False)), F.lit("bad_time")))


def split_quarantine(spark: SparkSession, responses: DataFrame, quarantine_path: str,
                     usable_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the quarantine (response_id, reason) and the usable responses.

    Each row goes to exactly one of the two tables.
    """
    tagged = responses.withColumn("reason", quarantine_reason())
    write_table(tagged.filter(F.col("reason").isNotNull()).select("response_id", "reason"), quarantine_path)
    write_table(tagged.filter(F.col("reason").isNull()).drop("reason"), usable_path)
    return spark.read.parquet(quarantine_path), spark.read.parquet(usable_path)


def keep_latest(rows: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first row by ``order`` (a merge's winner rule)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def profile_order() -> list[Column]:
    """Latest profile_at first; ties: larger Age, then larger Education."""
    return [F.col("profile_at").desc_nulls_last(), F.col("Age").desc_nulls_last(),
            F.col("Education").desc_nulls_last()]


ANSWER_KEY = ["ByWho", "SurveyVersion", "QuestionNum"]
ANSWER_COLUMNS = ["ByWho", "SurveyVersion", "QuestionNum", "response_id", "SurveyAnswer", "ActualAnswer",
                  "ConfidenceLevel", "DecisionTime", "submitted_at"]


def answer_order() -> list[Column]:
    """Latest submission first; ties to the larger response_id."""
    return [F.col("submitted_at").desc_nulls_last(), F.col("response_id").desc()]


def final_answers(responses: DataFrame) -> DataFrame:
    """Each rater's final answer per question: the latest submission, ties to
    the larger response_id. Responses with a null key are left out."""
    return keep_latest(responses.select(*ANSWER_COLUMNS).dropna(subset=ANSWER_KEY), ANSWER_KEY, answer_order())

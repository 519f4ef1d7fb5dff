"""Rater-level measures: raw-vote accuracy, top raters, calibration,
resolution and version overlap.

Rater 'correctness' always compares a response's mapped vote with the
question's gold (most frequent mapped gold, ties to 0); a null vote is
wrong. One rater can give a large share of all responses, so every
per-rater table is a plain aggregation with a map-side partial step; the
one window (resolution) runs over a rater's distinct confidence levels,
not over the rater's responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.operators.crowd import question_truth
from crowdlens.sources.tables import QUESTION_KEY, keyed, with_labels


def graded_responses(responses: DataFrame) -> DataFrame:
    """Responses on questions with a gold, with ``y`` and ``correct``.

    Every response of such a question is graded, whatever its own gold text.
    """
    truth = question_truth(responses)
    rows = keyed(with_labels(responses)).join(truth, QUESTION_KEY, "inner")
    return rows.withColumn("correct", F.coalesce(F.col("vote01") == F.col("y"), F.lit(False)))


def rater_vote_accuracy(responses: DataFrame) -> DataFrame:
    """Per rater: graded responses and the share that matches the gold."""
    g = graded_responses(responses).filter(F.col("ByWho").isNotNull())
    return g.groupBy("ByWho").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("correct").cast("double")).alias("accuracy"))


def top_k(acc: DataFrame, k: int = 10, acc_col: str = "accuracy", n_col: str = "n_rows",
          id_col: str = "ByWho") -> DataFrame:
    """The k best rows by accuracy desc, count desc, id asc, ranked 1..k.

    ``orderBy().limit(k)`` runs as a per-partition top-k followed by a merge
    of at most k rows per partition; the rank window sees only those k rows.
    """
    order = [F.col(acc_col).desc(), F.col(n_col).desc(), F.col(id_col).asc()]
    best = acc.orderBy(*order).limit(k).coalesce(1)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_raters(responses: DataFrame, k: int = 10) -> DataFrame:
    return top_k(rater_vote_accuracy(responses), k).select("rank", "ByWho", "accuracy", "n_rows")


def cohort_questions(responses: DataFrame, cohort: DataFrame) -> DataFrame:
    """Distinct questions that a cohort rater answered.

    The cohort has at most k rows (a top-k result), so broadcasting it is
    bounded by construction.
    """
    rows = keyed(responses).join(F.broadcast(cohort.select("ByWho")), "ByWho", "left_semi")
    return rows.select(*QUESTION_KEY).distinct()


def rater_calibration(responses: DataFrame) -> DataFrame:
    """Mean stated confidence (as a share) minus accuracy, per rater, over
    graded responses that state a confidence."""
    g = graded_responses(responses).filter(
        F.col("ByWho").isNotNull() & F.col("ConfidenceLevel").isNotNull())
    agg = g.groupBy("ByWho").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("ConfidenceLevel") / F.lit(100.0)).alias("mean_confidence"),
        F.avg(F.col("correct").cast("double")).alias("accuracy"))
    return agg.withColumn("calibration", F.col("mean_confidence") - F.col("accuracy"))


def rater_resolution(responses: DataFrame) -> DataFrame:
    """Goodman-Kruskal gamma of (confidence, correct) per rater.

    Over all pairs of a rater's responses: concordant when the higher
    confidence is the correct one, discordant when it is the incorrect one;
    pairs tied on either side are ignored. Counted without forming pairs:
    per confidence level, correct x incorrect-below (concordant) and
    incorrect x correct-below (discordant), with running sums over levels.
    """
    g = graded_responses(responses).filter(
        F.col("ByWho").isNotNull() & F.col("ConfidenceLevel").isNotNull())
    lv = g.groupBy("ByWho", "ConfidenceLevel").agg(
        F.count(F.when(F.col("correct"), 1)).alias("cor"),
        F.count(F.when(~F.col("correct"), 1)).alias("inc"))
    w = Window.partitionBy("ByWho").orderBy("ConfidenceLevel").rowsBetween(Window.unboundedPreceding, -1)
    lv = (lv.withColumn("inc_below", F.coalesce(F.sum("inc").over(w), F.lit(0)))
            .withColumn("cor_below", F.coalesce(F.sum("cor").over(w), F.lit(0))))
    agg = lv.groupBy("ByWho").agg(
        F.sum(F.col("cor") * F.col("inc_below")).cast("long").alias("concordant"),
        F.sum(F.col("inc") * F.col("cor_below")).cast("long").alias("discordant"))
    c, d = F.col("concordant"), F.col("discordant")
    return agg.withColumn("gamma", F.when((c + d) == 0, F.lit(None).cast("double"))
                          .otherwise((c - d).cast("double") / (c + d).cast("double")))


def rater_version_overlap(responses: DataFrame, versions: list[int]) -> DataFrame:
    """For each ordered pair of present versions (a, b): raters with
    responses in both, and their response count in version a.

    A rater's version set is bounded by the number of survey versions, so
    the per-rater self-join yields at most v*(v-1) rows per rater.
    """
    rows = responses.filter(F.col("ByWho").isNotNull() & F.col("SurveyVersion").isNotNull())
    per = rows.groupBy("ByWho", "SurveyVersion").agg(F.count(F.lit(1)).alias("n"))
    a = per.select("ByWho", F.col("SurveyVersion").alias("version_a"), F.col("n").alias("n_a"))
    b = per.select("ByWho", F.col("SurveyVersion").alias("version_b"))
    pairs = (a.join(b, "ByWho").filter(F.col("version_a") != F.col("version_b"))
             .groupBy("version_a", "version_b")
             .agg(F.count(F.lit(1)).alias("n_raters"), F.sum("n_a").cast("long").alias("n_responses_a")))
    spark = responses.sparkSession
    grid = spark.createDataFrame([(x, y) for x in versions for y in versions if x != y],
                                 "version_a int, version_b int")
    return (grid.join(pairs, ["version_a", "version_b"], "left")
            .select("version_a", "version_b",
                    F.coalesce("n_raters", F.lit(0)).cast("long").alias("n_raters"),
                    F.coalesce("n_responses_a", F.lit(0)).cast("long").alias("n_responses_a")))

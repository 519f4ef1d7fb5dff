"""What votes alone tell: how far raters agree, and which answers and raters to trust."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.labels import to01
from crowdlens.operators.ballots import Votes, ballots, judged, sums
from crowdlens.session import shared_root
from crowdlens.sources.compile import final_answers
from crowdlens.sources.tables import QUESTION_KEY, keyed, with_labels

# functions sent to Python workers carry this module's code, so these need no installed package
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rater_agreement(responses: DataFrame) -> DataFrame:
    """Krippendorff's alpha of the raters' final votes, overall and per version.

    1 means full agreement, 0 what chance would give. Two raters disagree on a
    question as often as its yes and no votes pair up, so two counts per question
    are enough and no pair of raters is formed. Questions with a single vote say
    nothing and are left out; alpha is null where all votes are equal.
    """
    last = final_answers(responses).select(*QUESTION_KEY, to01("SurveyAnswer").alias("vote"))
    votes = last.groupBy(*QUESTION_KEY).agg(F.count_if(F.col("vote") == 1).alias("yes"),
                                            F.count_if(F.col("vote") == 0).alias("no")).where("yes + no > 1")
    mixed = F.col("yes") * F.col("no") / (F.col("yes") + F.col("no") - 1)
    versions = votes.groupBy("SurveyVersion").agg(
        F.count("*").alias("n_questions"), F.sum("yes").alias("yes"), F.sum("no").alias("no"), F.sum(mixed).alias("mixed"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_questions", "yes", "no", "mixed")]
    scopes = versions.agg(F.lit("overall").alias("scope"), F.lit(None).cast("int").alias("version"), *sums).unionByName(
        versions.select(F.lit("version").alias("scope"), F.col("SurveyVersion").alias("version"),
                        "n_questions", "yes", "no", "mixed"))
    n = F.col("yes") + F.col("no")
    chance = F.nullif(F.col("yes").cast("double") * F.col("no"), F.lit(0.0))
    return scopes.select("scope", "version", "n_questions", n.alias("n_votes"),
                         (1 - (n - 1) * F.col("mixed") / chance).alias("alpha"))


def _yes_chance(votes: Votes, known: tuple) -> np.ndarray:
    """Each question's chance of yes: its share of yes votes as long as nothing is known of the raters."""
    if not known:
        return votes.per_question(votes.yes) / votes.per_question(votes.yes + votes.no)
    yes_rate, no_rate, share = known
    yes_weight, no_weight = np.log(yes_rate) - np.log(1 - no_rate), np.log(1 - yes_rate) - np.log(no_rate)
    with np.errstate(divide="ignore", over="ignore"):
        prior = np.log(share) - np.log(1 - share)
        weight = votes.yes * yes_weight[votes.rater] + votes.no * no_weight[votes.rater]
        return 1 / (1 + np.exp(-(votes.per_question(weight) + prior)))


def _expected(votes: Votes, known: tuple) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Per vote, expected hits and cases on yes and on no questions; per question, its chance and 1."""
    chance = _yes_chance(votes, known)
    p, n = chance[votes.question], votes.yes + votes.no
    nothing = np.zeros(len(chance))
    return [p * votes.yes, p * n, (1 - p) * votes.no, (1 - p) * n], [chance, np.ones(len(chance)), nothing, nothing]


def crowd_truth(responses: DataFrame, steps: int = 50) -> tuple[DataFrame, DataFrame]:
    """Each question's chance of "yes" and each rater's reliability, from votes alone.

    Two-class Dawid-Skene estimation. It starts from the shares of yes votes and
    alternates: a rater's hit rates on yes and on no questions follow from the
    questions' current chances, and these from the votes weighed by the rates. Rates
    are smoothed by one right and one wrong vote. Products of many rates are sums of
    logarithms, which can't vanish. Gold answers are never read.

    Returns (SurveyVersion, QuestionNum, n_votes, p_yes, label) and (ByWho,
    n_votes, yes_rate, no_rate).
    """
    spark = responses.sparkSession
    shared_root(spark)  # the votes are written there
    cast = keyed(with_labels(responses)).where(F.col("ByWho").isNotNull() & F.col("vote01").isNotNull())
    stored, raters, n_votes = ballots(cast.withColumn("yes", F.col("vote01") == 1))
    yes_rate = no_rate = np.full(len(raters), 0.5)
    known = ()
    for _ in range(steps if len(raters) else 0):
        (yes_hits, yes_cases, no_hits, no_cases), totals = sums(stored, raters, _expected, known, 4)
        yes_rate, no_rate = (1 + yes_hits) / (2 + yes_cases), (1 + no_hits) / (2 + no_cases)
        known = yes_rate, no_rate, min(1.0, totals[0] / totals[1])
    questions = judged(stored, raters, _yes_chance, known, "p_yes")
    reliability = spark.createDataFrame(pa.table({
        "ByWho": pa.array(raters, pa.int64()), "n_votes": pa.array(n_votes, pa.int64()),
        "yes_rate": yes_rate, "no_rate": no_rate}))
    return questions.select(*QUESTION_KEY, F.col("n").alias("n_votes"), "p_yes",
                            (F.col("p_yes") > 0.5).cast("int").alias("label")), reliability

"""How many people must judge a table pair: the majority's accuracy for every crowd size.

A crowd is drawn at random from a question's responses, so its chance to be right
depends only on how many responses there are and how many say yes. Questions that
agree in these numbers are counted together before any crowd size is looked at.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.operators.evaluation import overall_and_version
from crowdlens.operators.ranks import running_total

# functions sent to Python workers carry this module's code, so these need no installed package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 1 << 15  # pairs of crowd sizes computed at once


def chances_of_yes(n: int, yes: int, block: int = BLOCK) -> Iterator[np.ndarray]:
    """The chances that 1, 2, ... n of ``n`` responses, of which ``yes`` say yes, have a yes majority.

    Responses are drawn one by one. A draw changes the majority in two cases only: a yes
    after a tie makes one, and a no after a majority of one ends it in a tie. So each
    chance follows from the one before it and from the chance of a tie.
    """
    tie = 1.0  # nobody drawn yet
    majority = 0.0
    pairs = (n + 1) // 2
    for start in range(0, pairs, block):
        m = np.arange(start, min(start + block, pairs), dtype=np.float64)  # yes and no votes of the tie
        next_yes = np.maximum(yes - m, 0) / (n - 2 * m)
        then_no = np.maximum(n - yes - m, 0) / np.maximum(n - 2 * m - 1, 1)
        ties = tie * np.cumprod(2 * (2 * m + 1) / (m + 1) * next_yes * then_no)
        changes = np.stack([np.append(tie, ties[:-1]) * next_yes, -ties / 2], axis=1).ravel()
        chances = majority + np.cumsum(changes)
        tie, majority = ties[-1], chances[-1]
        chances = np.clip(chances[:n - 2 * start], 0, 1)
        if start + block >= pairs:
            chances[-1] = 2 * yes > n  # everybody: no chance is left
        yield chances


def _curves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for version, n, yes, truth, questions in zip(*(c.to_pylist() for c in batch.columns)):
            k = 1
            for chances in chances_of_yes(n, yes):
                sizes = np.arange(k, k + len(chances), dtype=np.int32)
                right = chances if truth else 1 - chances
                k += len(chances)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([version] * len(sizes), pa.int32()), pa.array(sizes), pa.array(right * questions),
                     pa.array(np.full(len(sizes), questions, np.int64)),
                     pa.array(np.where(sizes == n, right * questions, 0).astype(np.int64))],
                    names=["SurveyVersion", "k", "right", "n_questions", "right_at_end"])


def crowd_size_curve(questions: DataFrame) -> DataFrame:
    """(scope, version, k, expected_accuracy, n_questions) for crowds of k responses, overall and per version.

    ``questions`` has SurveyVersion, n_responses, n_yes and the truth y. A crowd says yes
    if more than half of it votes yes. Questions with fewer than k responses take part with
    all they have; ``n_questions`` counts the others.
    """
    alike = questions.groupBy("SurveyVersion", "n_responses", "n_yes", "y").agg(F.count("*").alias("questions"))
    curves = alike.mapInArrow(
        _curves, "SurveyVersion int, k int, right double, n_questions long, right_at_end long")
    scoped = (curves.withColumn("at", F.explode(overall_and_version(F.col("SurveyVersion"))))
              .groupBy("at.scope", "at.version", "k")
              .agg(*[F.sum(c).alias(c) for c in ("right", "n_questions", "right_at_end")]))
    sizes = running_total(scoped, ["scope", "version"], "k", "right_at_end", "right_before")
    totals = sizes.where("k = 1").select(  # every question has a response; one row per scope
        F.col("scope").alias("of"), F.col("version").alias("of_version"), F.col("n_questions").alias("total"))
    same = (F.col("scope") == F.col("of")) & F.col("version").eqNullSafe(F.col("of_version"))
    return sizes.join(totals, same).select(
        "scope", "version", "k", ((F.col("right") + F.col("right_before")) / F.col("total")).alias("expected_accuracy"),
        "n_questions")

"""Votes by question, for estimates that go back and forth between questions and raters.

Such estimates read all votes many times. Here the votes of a question are one row, so they
are shuffled once. Raters are few beside their votes: what is known of them goes to every
task, and each task returns one sum per rater.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.sources.tables import QUESTION_KEY

# functions sent to Python workers carry this module's code, so these need no installed package
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Votes:
    """A batch of questions, vote by vote: places of question and rater, and counts of yes and no."""

    def __init__(self, batch: pa.RecordBatch, raters: np.ndarray):
        self.questions = len(batch)
        self.question = np.repeat(np.arange(len(batch)), batch["raters"].value_lengths().to_numpy(zero_copy_only=False))
        self.rater = np.searchsorted(raters, batch["raters"].flatten().to_numpy())
        self.yes, self.no = (batch[c].flatten().to_numpy().astype(np.float64) for c in ("yes", "no"))

    def per_question(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.question, values, self.questions)


# Takes votes and what is known; returns values to sum per rater (one per vote) and overall (one per question).
Measure = Callable[[Votes, tuple], tuple[list[np.ndarray], list[np.ndarray]]]


def ballots(responses: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """(SurveyVersion, QuestionNum, raters, yes, no), stored; all raters in order; their numbers of votes.

    ``responses`` holds ByWho and ``yes``, a boolean.
    """
    votes = responses.groupBy(*QUESTION_KEY, "ByWho").agg(
        F.count_if("yes").cast("int").alias("yes"), F.count_if(~F.col("yes")).cast("int").alias("no"))
    stored = votes.groupBy(*QUESTION_KEY).agg(F.collect_list(F.struct("ByWho", "yes", "no")).alias("votes")).select(
        *QUESTION_KEY, F.col("votes.ByWho").alias("raters"), "votes.yes", "votes.no").checkpoint()
    found = stored.select(F.explode(F.arrays_zip("raters", "yes", "no")).alias("v")).groupBy("v.raters").agg(
        F.sum(F.col("v.yes") + F.col("v.no")).alias("n")).orderBy("raters").toArrow()
    return stored, found["raters"].to_numpy(), found["n"].to_numpy()


def sums(stored: DataFrame, raters: np.ndarray, measure: Measure, known: tuple,
         values: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``values`` that ``measure`` finds in all votes: a row of sums per value and rater, and the overall sums."""
    sent = stored.sparkSession.sparkContext.broadcast((raters, known))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raters, known = sent.value
        total = 0
        for batch in batches:
            votes = Votes(batch, raters)
            by_vote, by_question = measure(votes, known)
            total = total + np.array([np.append(np.bincount(votes.rater, v, len(raters)), q.sum())
                                      for v, q in zip(by_vote, by_question)])
        if not np.isscalar(total):
            value, place = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (value, place, total[value, place])],
                                             names=["value", "place", "amount"])

    found = stored.mapInArrow(add_up, "value long, place long, amount double").groupBy("value", "place").agg(
        F.sum("amount").alias("amount")).toArrow()
    sent.destroy()
    value, place, amount = (found[c].to_numpy() for c in ("value", "place", "amount"))
    total = np.zeros((values, len(raters) + 1))
    total[value, place] = amount
    return total[:, :-1], total[:, -1]


def judged(stored: DataFrame, raters: np.ndarray, judge: Callable[[Votes, tuple], np.ndarray], known: tuple,
           name: str) -> DataFrame:
    """Each question with its numbers of votes (``n``) and of yes, and what ``judge`` says as ``name``."""
    sent = stored.sparkSession.sparkContext.broadcast((raters, known))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raters, known = sent.value
        for batch in batches:
            votes = Votes(batch, raters)
            yes, n = (votes.per_question(v).astype(np.int64) for v in (votes.yes, votes.yes + votes.no))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in QUESTION_KEY), pa.array(n), pa.array(yes), pa.array(judge(votes, known))],
                names=[*QUESTION_KEY, "n", "n_yes", name])

    return stored.mapInArrow(add, f"SurveyVersion int, QuestionNum long, n long, n_yes long, {name} double").checkpoint()

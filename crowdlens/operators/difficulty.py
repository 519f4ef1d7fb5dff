"""Which table pairs are hard to judge, allowing for the raters who judged them."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.operators.ballots import Votes, ballots, judged, sums
from crowdlens.session import shared_root
from crowdlens.sources.tables import QUESTION_KEY, keyed, labelled_responses

# functions sent to Python workers carry this module's code, so these need no installed package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LONGEST_STEP = 2.0  # of one ability at once; keeps early steps from overshooting
INNER_STEPS = 40    # to solve for one step of all abilities


def _chance(votes: Votes, ability: np.ndarray, difficulty: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(difficulty[votes.question] - ability[votes.rater]))


def _difficulties(votes: Votes, ability: np.ndarray) -> np.ndarray:
    """The best difficulty of each question for given abilities, level included."""
    n = votes.yes + votes.no
    value = np.zeros(votes.questions)
    high = votes.per_question(n)  # no difficulty can be larger than the number of votes
    low = -high
    for _ in range(100):
        p = _chance(votes, ability, value)
        slope = value + votes.per_question(votes.yes - n * p)
        low, high = np.where(slope < 0, value, low), np.where(slope > 0, value, high)
        new = value - slope / (1 + votes.per_question(n * p * (1 - p)))
        new = np.where((new >= low) & (new <= high), new, (low + high) / 2)
        moved, value = np.abs(new - value).max(initial=0), new
        if moved < 1e-9:
            break
    return value


def _slopes(votes: Votes, known: tuple) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Per vote, right answers beyond the expected ones, their variance, and how a change of the abilities acts."""
    ability, change = known
    n, p = votes.yes + votes.no, _chance(votes, ability, _difficulties(votes, ability))
    spread = n * p * (1 - p)
    # the questions' difficulties follow the abilities
    follow = votes.per_question(spread * change[votes.rater]) / (1 + votes.per_question(spread))
    by_vote = [votes.yes - n * p, spread, spread * (change[votes.rater] - follow[votes.question])]
    return by_vote, [votes.per_question(v) for v in by_vote]


def _p_correct(votes: Votes, known: tuple) -> np.ndarray:
    ability, level = known
    return 1 / (1 + np.exp(_difficulties(votes, ability) - level))


def question_difficulty(responses: DataFrame, tolerance: float = 1e-4, max_steps: int = 100) -> tuple[DataFrame, DataFrame]:
    """Each question's chance to be judged rightly by an average rater, and each rater's ability.

    Rasch model: the log-odds of a right answer are the rater's ability plus a common
    level minus the question's difficulty, all with a standard normal prior. The values
    are those of the highest posterior. Given the raters, each question has its best
    difficulty by itself; the abilities and the level are found by Newton steps, each
    solved by conjugate gradients, until none moves by more than ``tolerance``. A vote
    that maps to no label is wrong; responses without a rater or a mapped gold are left out.

    Returns (SurveyVersion, QuestionNum, n_responses, n_correct, p_correct) and
    (ByWho, n_responses, ability).
    """
    spark = responses.sparkSession
    shared_root(spark)  # the votes are written there
    right = F.coalesce(F.col("vote01") == F.col("gold01"), F.lit(False))
    stored, raters, n_responses = ballots(
        keyed(labelled_responses(responses)).where(F.col("ByWho").isNotNull()).withColumn("yes", right))
    values = np.zeros(len(raters) + 1)  # the abilities and, last, the level

    def measured(change: np.ndarray) -> np.ndarray:
        """The three sums of :func:`_slopes` for every ability and the level."""
        return np.column_stack(sums(stored, raters, _slopes, (values[:-1] + values[-1], change[:-1] + change[-1]), 3))

    for _ in range(max_steps if len(raters) else 0):
        gap, spread, _ = measured(np.zeros_like(values))
        left, step = gap - values, np.zeros_like(values)
        scaled = left / (1 + spread)
        direction, size = scaled, left @ scaled
        enough = size * 1e-6
        for _ in range(INNER_STEPS):
            if size <= enough:
                break
            bent = measured(direction)[2] + direction
            share = size / (direction @ bent)
            step, left = step + share * direction, left - share * bent
            scaled = left / (1 + spread)
            size, before = left @ scaled, size
            direction = scaled + size / before * direction
        longest = np.abs(step).max()
        values = values + step * min(1.0, LONGEST_STEP / max(longest, LONGEST_STEP))
        if longest <= tolerance:
            break
    questions = judged(stored, raters, _p_correct, (values[:-1] + values[-1], values[-1]), "p_correct")
    abilities = spark.createDataFrame(pa.table({
        "ByWho": pa.array(raters, pa.int64()), "n_responses": pa.array(n_responses, pa.int64()), "ability": values[:-1]}))
    return questions.select(*QUESTION_KEY, F.col("n").alias("n_responses"), F.col("n_yes").alias("n_correct"),
                            "p_correct"), abilities

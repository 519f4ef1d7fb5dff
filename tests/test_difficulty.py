"""Question difficulty against a dense Newton solution in numpy, on made-up votes."""

import random

import numpy as np
import pytest

from crowdlens.operators.difficulty import question_difficulty

SCHEMA = "response_id long, ByWho long, SurveyVersion int, QuestionNum long, SurveyAnswer string, ActualAnswer string"


def made_up():
    """Votes of able and less able raters; one rater answers everything, some twice."""
    rng = random.Random(8)
    rows = []
    for q in range(45):
        for r in range(30):
            if r and r % 3 != q % 3 and (r, q % 3) != (7, 0):
                continue  # most raters see one version only
            for _ in range(1 + (r * q % 13 == 5)):
                right = rng.random() < 1 / (1 + np.exp(q % 5 - 2 - r % 4))
                vote = rng.choice(["yes", " T\n"]) if right else rng.choice(["no", "maybe", None])
                rows.append((len(rows), r, 1 + q % 3, q, vote, "Unionable"))
    return rows


def dense_solution(rows):
    """Chance of an average rater per question, and abilities, by Newton steps on all values at once."""
    questions, raters = (sorted({r[i] for r in rows}) for i in (3, 1))
    x = np.zeros((len(rows), 1 + len(questions) + len(raters)))
    x[:, 0] = 1
    for row, r in zip(x, rows):
        row[1 + questions.index(r[3])] = -1
        row[1 + len(questions) + raters.index(r[1])] = 1
    right = np.array([r[4] in ("yes", " T\n") for r in rows])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(w)), x.T @ (right - p) - w)
    d, a = w[1:1 + len(questions)], w[1 + len(questions):]
    return dict(zip(questions, 1 / (1 + np.exp(d - w[0])))), dict(zip(raters, a))


def test_chances_and_abilities_equal_the_dense_solution(spark):
    rows = made_up()
    ignored = [(9001, None, 1, 0, "yes", "yes"), (9002, 1, None, 0, "yes", "yes"), (9003, 1, 1, 0, "yes", "n/a")]
    questions, raters = question_difficulty(spark.createDataFrame(rows + ignored, SCHEMA))
    chances, abilities = dense_solution(rows)
    found = questions.collect()
    assert {r["QuestionNum"]: r["p_correct"] for r in found} == pytest.approx(chances, rel=5e-4)
    assert sum(r["n_responses"] for r in found) == len(rows)
    assert {r["ByWho"]: r["ability"] for r in raters.collect()} == pytest.approx(abilities, abs=1e-3)


def test_an_empty_table_has_no_questions(spark):
    questions, raters = question_difficulty(spark.createDataFrame([], SCHEMA))
    assert questions.count() == raters.count() == 0

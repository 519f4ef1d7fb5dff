"""Truth and reliability from votes alone, against plain Python on made-up votes."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from crowdlens.operators import agreement

SCHEMA = ("response_id long, ByWho long, SurveyVersion int, QuestionNum long, SurveyAnswer string, ActualAnswer string, "
          "ConfidenceLevel int, DecisionTime long, submitted_at timestamp")


def made_up(n_questions=40, n_raters=12, flip=0):
    """Votes of raters of which a third answer at random; some repeat, some say nothing."""
    rng = random.Random(4)
    rows = []
    for q in range(n_questions):
        for r in range(n_raters):
            vote = (q % 2 if r % 3 else rng.randrange(2)) ^ (rng.random() < 0.15)
            text = rng.choice([["no", " N\n", "0"], ["YES", "t", "Unionable "]][vote ^ flip])
            for _ in range(1 + (q * r % 11 == 5)):
                rows.append((len(rows), None if q * r == 6 else r, 1 + q % 3, q, rng.choice([text] * 9 + ["maybe"]), "yes",
                             50, 1000, dt.datetime(2024, 3, 4) + dt.timedelta(minutes=len(rows))))
    return rows + [(len(rows), 99, 4, 500, "yes", "no", 1, 1, dt.datetime(2024, 3, 4))]


def plain_truth(rows, steps):
    votes = []
    for _, who, version, question, text, *_ in rows:
        word = text.strip().lower()
        if who is not None and word != "maybe":
            votes.append(((version, question), who, int(word in ("yes", "t", "unionable"))))
    by_question, by_rater = defaultdict(list), defaultdict(list)
    for q, who, v in votes:
        by_question[q].append((who, v))
        by_rater[who].append((q, v))
    p = {q: sum(v for _, v in vs) / len(vs) for q, vs in by_question.items()}
    for _ in range(steps):
        prior = sum(p.values()) / len(p)
        a = {w: (1 + sum(p[q] for q, v in vs if v)) / (2 + sum(p[q] for q, _ in vs)) for w, vs in by_rater.items()}
        b = {w: (1 + sum(1 - p[q] for q, v in vs if not v)) / (2 + sum(1 - p[q] for q, _ in vs)) for w, vs in by_rater.items()}
        for q, vs in by_question.items():
            yes = prior * math.prod(a[w] if v else 1 - a[w] for w, v in vs)
            no = (1 - prior) * math.prod(1 - b[w] if v else b[w] for w, v in vs)
            p[q] = yes / (yes + no)
    return p, a, b


def test_truth_and_reliability_equal_plain_python(spark):
    rows = made_up()
    questions, raters = agreement.crowd_truth(spark.createDataFrame(rows, SCHEMA), steps=12)
    p, a, b = plain_truth(rows, 12)
    got = {(r["SurveyVersion"], r["QuestionNum"]): r for r in questions.collect()}
    assert {q: r["p_yes"] for q, r in got.items()} == pytest.approx(p, abs=1e-9)
    assert all(r["label"] == (r["p_yes"] > 0.5) for r in got.values())
    found = raters.collect()
    assert {r["ByWho"]: r["yes_rate"] for r in found} == pytest.approx(a)
    assert {r["ByWho"]: r["no_rate"] for r in found} == pytest.approx(b)


def test_gold_has_no_influence_and_odd_tables_have_a_result(spark):
    votes = spark.createDataFrame(made_up(8, 5), SCHEMA)
    plain, other = (agreement.crowd_truth(v, steps=3)[0].orderBy("QuestionNum").collect()
                    for v in (votes, votes.withColumn("ActualAnswer", F.lit(None).cast("string"))))
    assert [r["p_yes"] for r in plain] == pytest.approx([r["p_yes"] for r in other])
    only_yes = agreement.crowd_truth(votes.withColumn("SurveyAnswer", F.lit("yes")), steps=3)[0]
    assert {r["p_yes"] for r in only_yes.collect()} == {1.0}
    questions, raters = agreement.crowd_truth(votes.where("false"), steps=3)
    assert questions.count() == raters.count() == 0


def test_agreement_ignores_which_answer_is_called_yes(spark):
    """Laws of the coefficient; its values are compared with the reference SQL elsewhere."""
    def alphas(rows):
        return {(r["scope"], r["version"]): r["alpha"] for r in
                agreement.rater_agreement(spark.createDataFrame(rows, SCHEMA)).collect()}
    plain, swapped = alphas(made_up()), alphas(made_up(flip=1))
    assert plain == pytest.approx(swapped) and set(plain) == {("overall", None), ("version", 1), ("version", 2), ("version", 3)}
    one_answer = [(*r[:4], "yes", *r[5:]) for r in made_up(6, 4)]
    assert alphas(one_answer)["overall", None] is None
    assert alphas([]) == {("overall", None): None}

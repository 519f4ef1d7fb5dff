"""Learners under leave-one-version-out folds, checked against numpy
solutions of the same problems on the sample tables."""

import numpy as np
import pandas as pd
import pytest

from crowdlens.operators import crowd
from crowdlens.plans import jobs
from crowdlens.sources.tables import QUESTION_KEY, load_responses

FEATS = list(crowd.CROWD_FEATURES)


@pytest.fixture(scope="module")
def questions(spark, sf_small):
    cf = crowd.crowd_features(load_responses(spark, sf_small)).cache()
    return cf, cf.toPandas().sort_values(QUESTION_KEY).reset_index(drop=True)


def _fold_matrix(pdf, h, scale):
    """Median-filled (and standardised) train / test matrices of fold h."""
    tr, te = pdf[pdf.SurveyVersion != h], pdf[pdf.SurveyVersion == h]
    xtr = tr[FEATS].astype(float)
    xte = te[FEATS].astype(float)
    med = xtr.median()
    xtr, xte = xtr.fillna(med), xte.fillna(med)
    if scale:
        mu, sd = xtr.mean(), xtr.std(ddof=0).replace(0.0, 1.0)
        xtr, xte = (xtr - mu) / sd, (xte - mu) / sd
    xtr, xte = xtr.fillna(0.0), xte.fillna(0.0)   # an all-null train column carries no signal
    return tr, te, xtr.to_numpy(), xte.to_numpy()


def _newton_logistic(x, y, iters=100):
    """argmin sum(log-loss) + 0.5 |w|^2, intercept unpenalised."""
    xa = np.hstack([x, np.ones((x.shape[0], 1))])
    w = np.zeros(xa.shape[1])
    pen = np.ones(xa.shape[1])
    pen[-1] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-xa @ w))
        g = xa.T @ (p - y) + pen * w
        hess = xa.T @ (xa * (p * (1 - p))[:, None]) + np.diag(pen)
        step = np.linalg.solve(hess, g)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_logistic_regression_solves_the_penalised_sum_of_losses(spark, sf_small, questions):
    got = jobs.lovo_logistic_regression(spark, sf_small).toPandas()
    _, pdf = questions
    for h in sorted(pdf.SurveyVersion.unique()):
        tr, te, xtr, xte = _fold_matrix(pdf, h, scale=True)
        w = _newton_logistic(xtr, tr.y.to_numpy(dtype=float))
        want = 1.0 / (1.0 + np.exp(-(np.hstack([xte, np.ones((xte.shape[0], 1))]) @ w)))
        g = got[got.holdout_version == h].set_index("QuestionNum").loc[te.QuestionNum, "proba"].to_numpy()
        assert np.abs(g - want).max() < 1e-4


def _brute_knn(pdf, k=7):
    out = []
    for h in sorted(pdf.SurveyVersion.unique()):
        tr, te, xtr, xte = _fold_matrix(pdf, h, scale=True)
        ytr = tr.y.to_numpy()
        for i in range(len(te)):
            d = ((xtr - xte[i]) ** 2).sum(axis=1)
            idx = np.lexsort((tr.QuestionNum.to_numpy(), tr.SurveyVersion.to_numpy(), d))[:k]
            out.append((te.SurveyVersion.iloc[i], te.QuestionNum.iloc[i], ytr[idx].sum() / k))
    return pd.DataFrame(out, columns=["SurveyVersion", "QuestionNum", "want"])


def test_knn_vote_approx_is_within_its_error_bound(spark, sf_small, questions):
    got = jobs.knn_vote_approx(spark, sf_small).toPandas()
    m = got.merge(_brute_knn(questions[1]), on=QUESTION_KEY)
    assert len(m) == len(got) == len(questions[1])
    same_label = ((m.proba > 0.5) == (m.want > 0.5)).mean()
    assert same_label >= 0.95
    assert (m.proba - m.want).abs().max() <= 2 / 7 + 1e-12


def _pooled_accuracy(df):
    return float((df.label == df.y).mean())


def _base_rate(df):
    return float(max(df.y.mean(), 1 - df.y.mean()))


def test_random_forest_beats_the_base_rate_and_repeats_with_its_seed(spark, sf_small):
    a = jobs.lovo_random_forest(spark, sf_small).toPandas().sort_values(QUESTION_KEY).reset_index(drop=True)
    b = jobs.lovo_random_forest(spark, sf_small).toPandas().sort_values(QUESTION_KEY).reset_index(drop=True)
    assert _pooled_accuracy(a) > _base_rate(a)
    assert (a.label == b.label).all()


def test_gradient_boosting_beats_the_base_rate(spark, sf_small):
    df = jobs.lovo_gradient_boosting(spark, sf_small).toPandas()
    assert _pooled_accuracy(df) > _base_rate(df)

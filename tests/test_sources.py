"""Reading delimited response files, score-column removal and role mapping."""

import os
import tempfile

import pytest

from crowdlens.operators import crowd
from crowdlens.sources import tables

# made-up responses for the test, written with different delimiters
HEADER = ["response_id", "QuestionNum", "SurveyVersion", "ByWho", "SurveyAnswer", "ActualAnswer",
          "ConfidenceLevel", "DecisionTime", "ClickCount", "Santos", "Note"]
ROWS = [
    ["1", "10", "1", "7", "Yes", "Yes", "80", "1200", "3", "0.5", "ok"],
    ["2", "10", "1", "8", " no ", "Yes", "85.0", "900.5", "1", "", "x"],
    ["3", "11", "2", "7", "unionable", "No", "abc", "", "0", "0.25", ""],
]


def _write(rows, sep, bom=False):
    folder = tempfile.mkdtemp(prefix="crowdlens-csv-")
    path = os.path.join(folder, "responses.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(("\ufeff" if bom else "") + sep.join(HEADER) + "\n")
        for r in rows:
            fh.write(sep.join(r) + "\n")
    return path


@pytest.mark.parametrize("sep", [",", ";", "\t", "|"])
def test_separator_is_detected_from_the_header(spark, sep):
    df = tables.read_responses_csv(spark, _write(ROWS, sep, bom=(sep == ";")))
    assert df.columns == HEADER
    rows = {r["response_id"]: r for r in df.collect()}
    assert rows[2]["ConfidenceLevel"] == 85.0 and rows[2]["DecisionTime"] == 900.5
    assert rows[3]["ConfidenceLevel"] is None          # unparsable text becomes null
    assert rows[2]["Santos"] is None
    assert rows[2]["SurveyAnswer"] == " no "
    assert dict(df.dtypes)["QuestionNum"] == "bigint"


def test_given_separator_wins(spark):
    df = tables.read_responses_csv(spark, _write(ROWS, ";"), sep=";")
    assert df.count() == 3


def test_detect_separator_defaults_to_comma():
    assert tables.detect_separator("single") == ","
    assert tables.detect_separator("a;b;c,d") == ";"


def test_drop_score_columns_and_keep_present(spark):
    df = spark.createDataFrame([(1, 0.1, 0.2, "x")], "QuestionNum bigint, Santos double, d3l double, Note string")
    assert tables.drop_score_columns(df).columns == ["QuestionNum", "Note"]
    assert tables.keep_present(df, ["Note", "D3L", "QuestionNum"]) == ["Note", "QuestionNum"]


def test_roles_rename_to_canonical_columns(spark):
    df = spark.createDataFrame(
        [(10, 1, 7, "yes", "Yes", 1, 50, 100, 2), (10, 1, 8, "no", "Yes", 2, 60, 200, 3)],
        "item bigint, form int, worker bigint, answer string, truth string, response_id bigint, "
        "ConfidenceLevel int, DecisionTime bigint, ClickCount int")
    mapped = tables.with_roles(df, qid="item", version="form", user="worker", vote="answer", gold="truth")
    q = crowd.crowd_features(mapped).collect()
    assert len(q) == 1 and q[0]["n_total"] == 2 and q[0]["n_yes"] == 1


def test_roles_fail_clearly(spark):
    df = spark.createDataFrame([(1,)], "item bigint")
    with pytest.raises(ValueError, match="unknown roles"):
        tables.with_roles(df, question="item")
    with pytest.raises(ValueError, match="missing required columns"):
        tables.with_roles(df, user="worker")

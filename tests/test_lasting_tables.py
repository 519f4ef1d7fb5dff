"""Tables that outlive a load: any order of loads, and repeated loads, give the same table."""

import datetime as dt

import pytest
from crowdlens.plans import jobs
from crowdlens.sources.tables import  read_table


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def files_of(df):
    return sorted(df.inputFiles())


def plain_weeks(judgments):
    """The load log by a dictionary of final answers."""
    held, log = {}, []
    for week in sorted({r["arrived_at"].date() - dt.timedelta(days=r["arrived_at"].weekday()) for r in judgments}):
        load = [r for r in judgments if dt.timedelta() <= r["arrived_at"].date() - week < dt.timedelta(days=7)]
        before = {k: v["response_id"] for k, v in held.items()}
        for r in load:
            key = (r["ByWho"], r["SurveyVersion"], r["QuestionNum"])
            if None not in key and (key not in held or (r["submitted_at"], r["response_id"])
                                    > (held[key]["submitted_at"], held[key]["response_id"])):
                held[key] = r
        changed = sum(k in before and before[k] != v["response_id"] for k, v in held.items())
        log.append((week, len(load), len({r["response_id"] for r in load}), len(held) - len(before), changed, len(held)))
    return log


@pytest.fixture(scope="module")
def weekly(spark, sf_tiny, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("weekly"))
    return folder, jobs.merge_weekly_answers(spark, sf_tiny, folder).collect()


def test_weekly_log_equals_a_plain_merge(spark, sf_tiny, weekly):
    assert sorted(map(tuple, weekly[1])) == plain_weeks(read_table(spark, sf_tiny, "judgments").collect())


def test_last_answers_equal_one_merge_of_everything(spark, sf_tiny, weekly):
    once = jobs.latest_answers(spark, sf_tiny)
    assert rows_of(spark.read.parquet(f"{weekly[0]}/answers").select(*once.columns)) == rows_of(once)


def test_rater_profiles_merge_twice_into_one_table(spark, sf_tiny, tmp_path):
    path = f"{tmp_path}/raters"
    once = rows_of(jobs.latest_rater_profiles(spark, sf_tiny, path))
    assert rows_of(jobs.latest_rater_profiles(spark, sf_tiny, path)) == once


def test_predictions_written_twice_stay_one_run(spark, sf_tiny, tmp_path):
    path = f"{tmp_path}/predictions"
    once = rows_of(jobs.write_predictions(spark, sf_tiny, path))
    assert rows_of(jobs.write_predictions(spark, sf_tiny, path)) == once and once

"""Work that must not grow faster than the tables: what is shuffled, stored and held together."""

import os
import re
from urllib.parse import urlparse

import pytest

from crowdlens.operators import activity, agreement, difficulty, folds
from crowdlens.sources.tables import latest_profiles, load_responses, read_table


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_copies_for_the_folds_are_not_shuffled(spark, sf_tiny):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        features = folds.fold_features(load_responses(spark, sf_tiny), latest_profiles(read_table(spark, sf_tiny, "raters")))
        above_the_copies = plan_of(features).split("Generate explode")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange" not in above_the_copies


def test_no_sketch_of_raters_per_response(spark, sf_tiny):
    plan = plan_of(activity.approx_distinct_raters(read_table(spark, sf_tiny, "judgments")))
    keys = [re.search(r"keys=\[(.*?)\], functions", line)[1] for line in plan.splitlines() if "approx_count_distinct" in line]
    assert keys and not any("response_id" in k for k in keys)


@pytest.mark.parametrize("estimate", [lambda r: agreement.crowd_truth(r, steps=6), difficulty.question_difficulty])
def test_estimates_store_the_votes_once(spark, sf_tiny, estimate):
    def stored():
        return len([d for d in os.listdir(urlparse(spark.sparkContext.getCheckpointDir()).path) if d.startswith("rdd-")])

    before = stored()
    estimate(load_responses(spark, sf_tiny))
    assert stored() - before <= 2  # the votes and the result, whatever the number of steps

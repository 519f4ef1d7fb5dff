"""Running totals over many ranges, and weeks answered from daily summaries."""

import datetime as dt
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from crowdlens.operators import ranks, summaries
from crowdlens.plans import jobs
from crowdlens.sources.tables import distinct_responses, read_table


def test_running_totals_cross_the_borders_of_ranges(spark):
    rng = random.Random(1)
    rows = [(None if i % 5 else i % 3, v, rng.randrange(9)) for i, v in enumerate(rng.sample(range(10_000), 900))]
    rows.append((1, None, 4))  # a null comes first
    table = spark.createDataFrame(rows, "g int, v int, n int").repartition(4)
    got = {(r["g"], r["v"]): r["before"] for r in
           ranks.running_total(table, ["g"], "v", "n", "before", rows_per_range=50).collect()}
    expected, total = {}, defaultdict(int)
    for g, v, n in sorted(rows, key=lambda r: -1 if r[1] is None else r[1]):
        expected[g, v] = total[g]
        total[g] += n
    assert got == expected
    assert ranks.running_total(table.where("false"), ["g"], "v", "n", "before").count() == 0


def plain_weeks(responses):
    """(version, day) -> number of responses, raters and sorted times of the last seven days."""
    by_day = defaultdict(list)
    for r in responses:
        if r["SurveyVersion"] is not None:
            by_day[r["SurveyVersion"], r["submitted_at"].date()].append(r)
    out = {}
    for version in {v for v, _ in by_day}:
        days = [d for v, d in by_day if v == version]
        for i in range((max(days) - min(days)).days + 1):
            day = min(days) + dt.timedelta(days=i)
            held = [r for back in range(7) for r in by_day.get((version, day - dt.timedelta(days=back)), [])]
            out[version, day] = (len(held), len({r["ByWho"] for r in held} - {None}),
                                 sorted(r["DecisionTime"] for r in held if r["DecisionTime"] is not None))
    return out


def check_weeks(found, responses):
    expected = plain_weeks(responses)
    assert {(r["SurveyVersion"], r["day"]) for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        n, raters, times = expected[r["SurveyVersion"], r["day"]]
        assert r["n_responses"] == n and abs(r["n_raters"] - raters) <= 0.05 * raters
        if not times:
            assert r["median_time"] is None
            continue
        middle, slack = math.ceil(len(times) / 2), math.ceil(len(times) / 100)
        assert r["median_time"] in times[max(0, middle - slack - 1):middle + slack]


def test_weeks_from_summaries_stay_within_the_allowed_errors(spark, sf_small, data_root):
    for folder in (sf_small, f"{data_root}/odd"):
        check_weeks(jobs.rolling_week_activity(spark, folder).collect(),
                    distinct_responses(read_table(spark, folder, "judgments")).collect())


def test_large_sketches_and_days_without_responses(spark):
    rows = spark.range(60_000).select(
        F.lit(1).alias("SurveyVersion"), (F.col("id") % 7000).alias("ByWho"),
        F.timestamp_seconds(1_700_000_000 + 86_400 * F.element_at(F.array(*map(F.lit, (0, 1, 3, 14))), (F.col("id") % 4 + 1).cast("int")))
        .alias("submitted_at"),
        F.when(F.col("id") % 4 != 3, F.pmod(F.hash("id"), F.lit(1_000_000)).cast("long")).alias("DecisionTime"))
    check_weeks(summaries.rolling_activity(summaries.daily_summaries(rows)).collect(), rows.collect())


def test_new_responses_change_only_their_own_days(spark, sf_tiny, tmp_path):
    table, responses = f"{tmp_path}/days", distinct_responses(read_table(spark, sf_tiny, "judgments"))
    summaries.store_days(responses, table)
    before = set(spark.read.parquet(table).inputFiles())
    day = spark.read.parquet(table).agg(F.min("day")).first()[0]
    summaries.store_days(responses.where(F.to_date("submitted_at") == F.lit(day)), table)
    after = set(spark.read.parquet(table).inputFiles())
    assert before - after and all(f"day={day}" in f for f in before ^ after)
    check_weeks(summaries.rolling_activity(spark.read.parquet(table)).collect(), responses.collect())

"""Daily summaries of the response log that answer questions about any longer time.

A summary holds a count, a sketch of the distinct raters and a sketch of the decision
times. Sketches merge, so a rater who is active on several days counts once, and
medians of a week need no second look at the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.sources.lasting import replace_parts

RATER_SKETCH_BITS = 14  # a standard error of 0.8 %
TIME_SKETCH_SIZE = 4096  # exact up to about as many times; beyond, ranks are off by under 0.1 %


def daily_summaries(responses: DataFrame) -> DataFrame:
    """One row per version and UTC day of submission; ``responses`` has one row per response."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("submitted_at") / 86400).cast("int"))
    return responses.where("SurveyVersion IS NOT NULL AND submitted_at IS NOT NULL").groupBy(
        "SurveyVersion", day.alias("day")).agg(
        F.count("*").alias("n_responses"), F.count("DecisionTime").alias("n_times"),
        F.hll_sketch_agg("ByWho", RATER_SKETCH_BITS).alias("raters"),
        F.kll_sketch_agg_bigint("DecisionTime", TIME_SKETCH_SIZE).alias("times"))


def store_days(responses: DataFrame, table: str) -> None:
    """Replace the stored summaries of the days in ``responses``, which has all responses of these days.

    Other days keep their files.
    """
    replace_parts(daily_summaries(responses), table, "day")


def rolling_activity(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Per version and day, the activity of the last ``days`` days, from summaries alone.

    Every day from a version's first to its last has a row, with or without responses.
    """
    calendar = summaries.groupBy("SurveyVersion").agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        "SurveyVersion", F.explode(F.sequence("first", "last")).alias("day"))
    reach = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    merged = summaries.withColumn("day", reach).groupBy("SurveyVersion", "day").agg(
        F.sum("n_responses").alias("n_responses"), F.sum("n_times").alias("n_times"),
        F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("n_raters"),
        F.kll_merge_agg_bigint("times").alias("times"))
    return calendar.join(merged, ["SurveyVersion", "day"], "left").select(
        "SurveyVersion", "day", F.coalesce("n_responses", F.lit(0)).alias("n_responses"),
        F.coalesce("n_raters", F.lit(0)).alias("n_raters"),
        F.when(F.col("n_times") > 0, F.kll_sketch_get_quantile_bigint("times", F.lit(0.5))).alias("median_time"))

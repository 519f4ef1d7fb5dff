"""Responses and raters per submission day (UTC), from the response stream.

A response counts for its submission day only if it arrives at most one
day after that day ends; later arrivals are dropped. The rule is applied
to each row from its own two timestamps, so the counts do not depend on
how the feed is cut into micro-batches.

The stream groups by one-day event-time windows on ``submitted_at``. Its
watermark trails the newest submission by two days plus the feed's
disorder: no row that passes the arrival rule is ever older than the
watermark, and a day's window closes only after every row that may still
count for it has arrived. Closed days are appended once and never revised.

Distinct raters per day are counted in two steps so no day's rater set is
ever collected in one place: (day, rater) groups first, spread over the
cluster by hash, then one count per day.

A stream never learns that its input has ended, so its last days stay
open. When the feed is finished, :func:`close_open_days` computes the days
the stream has not emitted from the feed with the same rule, once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.streaming.feed import run_until_drained

SECONDS_PER_DAY = 86_400
# How long after its day ends a response may still arrive and count.
ARRIVAL_GRACE_SECONDS = SECONDS_PER_DAY


def _utc_day_number(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY)


def counted_rows(responses: DataFrame) -> DataFrame:
    """Rows that arrive no later than one day after their submission day ends."""
    day_end = (_utc_day_number(F.col("submitted_at")) + 1) * SECONDS_PER_DAY
    return responses.filter(F.unix_micros("arrived_at")
                            <= (day_end + ARRIVAL_GRACE_SECONDS) * 1_000_000)


def daily_activity_stream(feed: DataFrame, disorder_seconds: int = 3_600) -> DataFrame:
    """Streaming frame of closed days: day, n_responses, n_raters."""
    delay = f"{2 * SECONDS_PER_DAY + disorder_seconds} seconds"
    rows = (counted_rows(feed).withWatermark("submitted_at", delay)
            .dropDuplicatesWithinWatermark(["response_id"]))
    per_rater = rows.groupBy(F.window("submitted_at", "1 day").alias("w"), "ByWho").agg(
        F.count(F.lit(1)).alias("n"))
    per_day = per_rater.groupBy(F.window(F.window_time("w"), "1 day").alias("d")).agg(
        F.sum("n").alias("n_responses"), F.count("ByWho").alias("n_raters"))
    return per_day.select(F.date_from_unix_date(_utc_day_number(F.col("d.start"))).alias("day"),
                          "n_responses", "n_raters")


def emit_closed_days(feed: DataFrame, out_dir: str, checkpoint_dir: str, disorder_seconds: int = 3_600) -> None:
    """Append the days that closed since the last run, then stop."""
    writer = (daily_activity_stream(feed, disorder_seconds).writeStream.format("parquet")
              .option("path", f"{out_dir}/emitted").option("checkpointLocation", checkpoint_dir)
              .outputMode("append").queryName("daily_activity"))
    run_until_drained(writer)


def daily_activity(responses: DataFrame) -> DataFrame:
    """Batch form of the same counts over a finished table."""
    rows = counted_rows(responses).dropDuplicates(["response_id"])
    day = F.date_from_unix_date(_utc_day_number(F.col("submitted_at"))).alias("day")
    per_rater = rows.groupBy(day, "ByWho").agg(F.count(F.lit(1)).alias("n"))
    return per_rater.groupBy("day").agg(F.sum("n").alias("n_responses"), F.count("ByWho").alias("n_raters"))


def close_open_days(spark: SparkSession, finished_feed: DataFrame, out_dir: str) -> None:
    """Once the feed has ended: write the days the stream left open.

    Only rows submitted after the last emitted day are read (a filter that
    Parquet statistics prune), and the result is written to its own folder,
    replacing an earlier close of the same output.
    """
    emitted = read_emitted(spark, out_dir)
    last = emitted.agg(F.max("day")).first()[0] if emitted is not None else None
    rest = finished_feed
    if last is not None:
        start = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        rest = rest.filter(F.col("submitted_at") >= F.lit(start))
    daily_activity(rest).write.mode("overwrite").parquet(f"{out_dir}/closed")


def read_emitted(spark: SparkSession, out_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{out_dir}/emitted")
    except Exception as err:  # nothing emitted yet: the sink has no files
        if "UNABLE_TO_INFER_SCHEMA" in str(err) or "PATH_NOT_FOUND" in str(err):
            return None
        raise


def read_daily_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every emitted day, plus the days closed at the end of the feed."""
    parts = [spark.read.parquet(f"{out_dir}/closed")]
    emitted = read_emitted(spark, out_dir)
    if emitted is not None:
        parts.insert(0, emitted)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("day", "n_responses", "n_raters")

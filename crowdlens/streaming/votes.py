"""Running vote counts per question, maintained from the response stream.

Each micro-batch writes the responses it adds to a log of its own and, beside
it, their vote counts per question. A batch's folders are replaced on replay, so
both logs are exactly-once. The current counts are the sums over all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.functions.labels import to01
from crowdlens.sources.tables import QUESTION_KEY
from crowdlens.streaming.feed import append_new, run_until_drained

VOTE_COLUMNS = ["response_id", "QuestionNum", "SurveyVersion", "SurveyAnswer", "arrived_at"]
VOTE_COUNTS = ["n_total", "n_yes", "n_no", "n_null"]


def question_vote_counts(responses: DataFrame) -> DataFrame:
    """Counts of mapped votes per question over distinct responses."""
    vote = to01("SurveyAnswer")
    keyed = responses.filter(F.col("SurveyVersion").isNotNull() & F.col("QuestionNum").isNotNull())
    return keyed.groupBy(*QUESTION_KEY).agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count(F.when(vote == 1, F.lit(1))).alias("n_yes"),
        F.count(F.when(vote == 0, F.lit(1))).alias("n_no"),
        F.count(F.when(vote.isNull(), F.lit(1))).alias("n_null"))


def _count_batch(log_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        added = append_new(batch, batch_id, f"{log_dir}/responses")
        question_vote_counts(added).write.mode("overwrite").parquet(f"{log_dir}/counts/batch_id={batch_id}")
    return write


def update_question_votes(feed: DataFrame, log_dir: str, checkpoint_dir: str) -> None:
    """Fold everything new in the feed into the per-question counts, then stop."""
    writer = (feed.select(*VOTE_COLUMNS).writeStream.foreachBatch(_count_batch(log_dir))
              .option("checkpointLocation", checkpoint_dir).queryName("question_votes"))
    run_until_drained(writer)


def current_question_votes(spark: SparkSession, log_dir: str) -> DataFrame:
    """Counts of every question over all batches."""
    return spark.read.parquet(f"{log_dir}/counts").groupBy(*QUESTION_KEY).agg(
        *[F.sum(c).alias(c) for c in VOTE_COUNTS])

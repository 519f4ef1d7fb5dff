"""Stream the response feed into the compiled response table.

Each micro-batch appends the responses that the table does not hold yet, in a
folder of its own that a replay replaces. A job stopped at any point and
restarted from its checkpoint neither loses nor doubles a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdlens.streaming.feed import append_new, run_until_drained

STREAM_COMPILED_COLUMNS = ["response_id", "QuestionNum", "SurveyVersion", "ByWho", "SurveyAnswer",
                           "ActualAnswer", "submitted_at", "arrived_at"]


def compile_feed(feed: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Append everything new in the feed to the compiled table, then stop."""
    writer = (feed.select(*STREAM_COMPILED_COLUMNS).writeStream
              .foreachBatch(lambda batch, batch_id: append_new(batch, batch_id, table_dir) and None)
              .option("checkpointLocation", checkpoint_dir).queryName("compile_responses"))
    run_until_drained(writer)


def read_compiled(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*STREAM_COMPILED_COLUMNS)

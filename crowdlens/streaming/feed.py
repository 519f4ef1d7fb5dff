"""The response feed as a stream, and exactly-once de-duplication.

The feed is a folder of Parquet files that grows by appends. A response can be
delivered again as an identical copy, and files can arrive in any order, days
apart. Each micro-batch is therefore compared with what earlier batches have
written, not with a limited memory of recent ids: no response is dropped for
arriving late and none is written twice. Copies share ``arrived_at``, so only
the arrival days that a batch touches are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

NO_DAY = "1970-01-01"  # partition of rows without an arrival time


def read_feed(spark: SparkSession, folder: str, file_glob: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the Parquet files in ``folder`` (optionally only names
    matching ``file_glob``), oldest file first.

    The schema is taken from the files already present (one footer read),
    so later files must share it.
    """
    batch = spark.read
    stream = spark.readStream
    if file_glob:
        batch = batch.option("pathGlobFilter", file_glob)
        stream = stream.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    schema = batch.parquet(folder).schema
    return stream.schema(schema).parquet(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_table_feed(spark: SparkSession, base: str, name: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of table ``<base>/<name>.parquet``: its part files when the
    table is a folder, else the single file picked out of ``base``."""
    path = f"{base.rstrip('/')}/{name}.parquet"
    if is_folder(spark, path):
        return read_feed(spark, path, max_files_per_trigger=max_files_per_trigger)
    return read_feed(spark, base, file_glob=f"{name}.parquet", max_files_per_trigger=max_files_per_trigger)


def append_new(batch: DataFrame, batch_id: int, table_dir: str) -> DataFrame:
    """Write the responses that no earlier batch holds; returns what was written.

    A batch has a folder of its own, partitioned by arrival day. Running a batch
    again replaces its folder and looks only at batches with lower numbers, so a
    restart gives the same table.
    """
    spark = batch.sparkSession
    day = F.coalesce(F.to_date("arrived_at"), F.lit(NO_DAY).cast("date"))
    fresh = batch.dropDuplicates(["response_id"]).withColumn("arrival_day", day)
    if batch_id and is_folder(spark, table_dir):
        days = [r[0] for r in fresh.select("arrival_day").distinct().collect()]
        schema = fresh.withColumn("batch_id", F.lit(batch_id).cast("long")).schema
        seen = spark.read.schema(schema).parquet(table_dir).where(
            (F.col("batch_id") < batch_id) & F.col("arrival_day").isin(days)).select("response_id")
        fresh = fresh.join(seen, "response_id", "left_anti")
    path = f"{table_dir}/batch_id={batch_id}"
    fresh.write.mode("overwrite").partitionBy("arrival_day").parquet(path)
    return spark.read.schema(fresh.schema).parquet(path)


def run_until_drained(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything the feed holds now, in as many micro-batches as its
    trigger limits allow, then stop; a later call resumes from the
    checkpoint."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {failure}")
    return query

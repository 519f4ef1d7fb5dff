"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, works on all documents that the one
before it kept, and returns them with the same columns; the last one returns
the training sequences. ``run`` writes each stage's result as Parquet to the
shared folder and reads it back, so a failure never repeats finished stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdlens.llm.decontaminate import drop_contaminated
from crowdlens.llm.line_dedup import dedup_lines
from crowdlens.llm.ngram_join import drop_near_duplicates
from crowdlens.llm.packing import training_sequences
from crowdlens.llm.toxicity import drop_toxic
from crowdlens.session import new_output_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity chain does not reject."""
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that an earlier document holds."""
    return dedup_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences, one row per piece of a document."""
    return training_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_dir(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

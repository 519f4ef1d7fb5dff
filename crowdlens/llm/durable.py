"""Cutting lineage through the shared checkpoint folder, and broadcasts of a checked size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.session import shared_root

BROADCAST_ROWS = 200_000  # of narrow rows: some 10 to 20 MB in each executor
ROWS_A_TASK = 1 << 16  # of narrow rows; fewer are not worth a task, with files of its own in every shuffle


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once to the folder that all executors share.

    Later steps read the files, so a lost executor never repeats the work
    before this point. The session's ``spark.checkpoint.dir`` names the folder.
    """
    sc = df.sparkSession.sparkContext
    root = shared_root(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint()


def text_key() -> Column:
    """Tells rows apart by ``doc_id`` and text; only exact repeats share it."""
    return F.xxhash64("doc_id", "text")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, a written table of narrow rows, marked for a broadcast if its row count allows one.

    Beyond that size Spark shuffles both sides of the join.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def tasks_for(rows: int) -> int:
    """How many tasks ``rows`` narrow rows deserve, for ``coalesce``."""
    return -(-rows // ROWS_A_TASK) or 1

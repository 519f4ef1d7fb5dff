"""Move documents between shards until all shards hold about as many bytes.

Documents lie in fixed blocks, ``BLOCKS`` in each shard at most, chosen by a
hash of their id. A minimum-cost flow from the old shards' sizes to the new
capacities says how many bytes each shard hands to which other one; bytes that
stay cost nothing, so the flow moves as few as possible. Whole blocks are then
picked to carry it out, and only shards that gain or lose a block are rewritten.

The plan is made from one row per block. Their number depends on the number of
shards, never on the number of documents.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlens.session import new_output_dir

SHARDS = 8
BLOCKS = 2048


def least_moves(sizes: list[int], capacities: list[int], cost: list[list[int]] | None = None) -> dict[tuple[int, int], int]:
    """Bytes to send from shard i to shard j, at the lowest total cost.

    Successive shortest paths: a path from a shard with a surplus to one with
    room may run back over bytes that an earlier path has assigned. ``cost`` is
    the price of a byte between two shards, 1 for all if left out; the diagonal
    is free. Capacities must add up to at least the sizes.
    """
    n, m = len(sizes), len(capacities)
    price = lambda i, j: 0 if i == j else (cost[i][j] if cost else 1)
    left, room, flow = list(sizes), list(capacities), defaultdict(int)
    while any(left):
        far = {("old", i): 0 for i in range(n) if left[i]}
        came: dict[tuple[str, int], tuple[str, int]] = {}
        changed = True
        while changed:
            changed = False
            for i in range(n):
                for j in range(m):
                    for a, b, w in ((("old", i), ("new", j), price(i, j)), (("new", j), ("old", i), -price(i, j))):
                        if a in far and (a[0] == "old" or flow[i, j]) and far[a] + w < far.get(b, float("inf")):
                            far[b], came[b], changed = far[a] + w, a, True
        end = min((j for j in range(m) if room[j] and ("new", j) in far), key=lambda j: (far["new", j], j))
        path, node = [], ("new", end)
        while node in came:
            path.append((came[node], node))
            node = came[node]
        amount = min([left[node[1]], room[end], *(flow[b[1], a[1]] for a, b in path if a[0] == "new")])
        for a, b in path:
            if a[0] == "old":
                flow[a[1], b[1]] += amount
            else:
                flow[b[1], a[1]] -= amount
        left[node[1]] -= amount
        room[end] -= amount
    return {k: v for k, v in flow.items() if v}


def place_blocks(blocks: list[tuple[int, int, int]], shards: int) -> dict[tuple[int, int], int]:
    """New shard of each (shard, block), from (shard, block, bytes) of each.

    Carries out the flow with whole blocks, the largest first. What whole blocks
    cannot settle exactly is evened out by single blocks between the fullest and
    the emptiest shard.
    """
    sizes = [0] * max([shards, *(b[0] + 1 for b in blocks)])
    for shard, _, size in blocks:
        sizes[shard] += size
    total = sum(sizes)
    capacities = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    due = least_moves(sizes, capacities)
    place = {(shard, block): shard for shard, block, _ in blocks}
    size_of = {(shard, block): size for shard, block, size in blocks}
    for key in sorted(size_of, key=lambda k: (-size_of[k], k)):
        shard, size = key[0], size_of[key]
        options = [(due[i, j], -j) for i, j in due if i == shard and j != shard and due[i, j] >= size]
        if options:
            target = -max(options)[1]
            due[shard, target] -= size
            place[key] = target
        elif shard >= shards:
            place[key] = max(range(shards), key=lambda j: (due.get((shard, j), 0), -j))
    load = [0] * shards
    for key, shard in place.items():
        load[shard] += size_of[key]
    held = defaultdict(set)
    for key, shard in place.items():
        held[shard].add(key)
    for _ in range(4 * shards):
        high, low = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[high] - load[low]
        fitting = [k for k in held[high] if 0 < size_of[k] < gap]
        if not fitting:
            break
        key = min(fitting, key=lambda k: (abs(2 * size_of[k] - gap), k))
        held[high].remove(key)
        held[low].add(key)
        place[key] = low
        load[high] -= size_of[key]
        load[low] += size_of[key]
    return place


def _block() -> Column:
    return F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(BLOCKS)).cast("int")


def _weight() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def reshard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``block``, ``size`` and ``new_shard`` set; needs doc_id, text and old_shard.

    A document weighs the UTF-8 bytes of its text plus one. Rows with equal
    ``doc_id`` in one shard move together. A null ``old_shard`` counts as 0.
    """
    rows = docs.withColumns({
        "old_shard": F.coalesce("old_shard", F.lit(0)).cast("int"),
        "block": _block(),
        "size": _weight(),
    })
    sizes = rows.groupBy("old_shard", "block").agg(F.sum("size")).collect()
    place = place_blocks(sorted(tuple(r) for r in sizes), shards)
    moves = docs.sparkSession.createDataFrame(
        [(i, b, to) for (i, b), to in place.items()] or [(0, -1, 0)], "old_shard int, block int, new_shard int")
    return rows.join(F.broadcast(moves), ["old_shard", "block"], "left")


def with_slots(rows: DataFrame) -> DataFrame:
    """Adds ``slot``, a number within ``new_shard`` without gaps, by block and doc_id.

    Blocks are numbered on their own and shifted by the rows of the blocks before
    them, so no task holds a whole shard.
    """
    key = ["new_shard", "old_shard", "block"]
    counts = rows.groupBy(*key).count()
    before = Window.partitionBy("new_shard").orderBy("old_shard", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*key, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy(*key).orderBy("doc_id", "text_crc32"))
    # one row per block: at most BLOCKS for each old shard
    return rows.withColumn("nth", inside).join(F.broadcast(offsets), key).withColumn(
        "slot", (F.col("offset") + F.col("nth") - 1).cast("long"))


def rewrite_shards(spark: SparkSession, layout: str, shards: int = SHARDS) -> DataFrame:
    """Rebalance a folder of ``old_shard=<n>`` subfolders; (shard, path, rewritten).

    Shards that gain or lose documents are written to a new folder beside the
    session's checkpoints, with all columns that they had; the paths of untouched
    shards stay as they are, and a shard without documents has no path.
    Nothing is deleted: the caller switches over to the returned paths.
    """
    docs = spark.read.parquet(layout)
    own = [c for c in docs.columns if c != "old_shard"]
    # within a struct the documents' columns cannot clash with those of the plan
    rows = reshard(docs.select("doc_id", "text", "old_shard", F.col("old_shard").isNull().alias("unplaced"),
                               F.struct(*(docs[c] for c in own)).alias("row")), shards)
    ways = rows.select("old_shard", "new_shard", "unplaced").distinct().collect()
    held = {r["new_shard"] for r in ways}
    touched = held & {s for r in ways if r["unplaced"] or r["old_shard"] != r["new_shard"]
                      for s in (r["old_shard"], r["new_shard"])}
    out, folder = new_output_dir(spark, "shards"), "new_shard"
    while folder in {c.lower() for c in own}:
        folder += "_"
    (rows.where(F.col("new_shard").isin(sorted(touched))).select("row.*", F.col("new_shard").alias(folder))
     .write.partitionBy(folder).parquet(out))
    paths = {s: f"{out}/{folder}={s}" if s in touched else f"{layout}/old_shard={s}" for s in held}
    return spark.createDataFrame([(s, paths.get(s), s in touched) for s in range(shards)],
                                 "shard int, path string, rewritten boolean")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Spread documents that lie by source over eight shards of nearly equal bytes.

    The documents are written by source and moved from there; the result lists
    what the balanced shards' files hold.
    """
    by_source = F.coalesce(F.pmod(F.crc32(F.col("source").cast("binary")), F.lit(SHARDS)), F.lit(0)).cast("int")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({"first_shard": by_source, "old_shard": by_source})
    shards = []
    if not docs.isEmpty():
        layout = new_output_dir(spark, "layout")
        docs.write.partitionBy("old_shard").parquet(layout)
        shards = rewrite_shards(spark, layout).where("path IS NOT NULL").collect()
    files = [spark.read.parquet(r["path"]).withColumn("new_shard", F.lit(r["shard"])) for r in shards]
    held = reduce(DataFrame.unionByName, files or [docs.limit(0).withColumn("new_shard", F.lit(0))])
    placed = held.select("doc_id", F.col("first_shard").alias("old_shard"), _block().alias("block"), "new_shard",
                         _weight().alias("size"), F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"))
    return with_slots(placed).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("new_shard").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")

"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents are partitioned into groups of similar ones. A table of shingles and
groups keeps each group's union of rare shingles. A query meets only groups whose
union holds one of the query's rarest shingles; a group is opened, and compared
document by document, only if its full union holds three quarters of the query.

Links are found in three rounds. Each document has ``BANDS`` keys made of ``ROWS``
min-hashes, and two documents that share a key may be linked; a pair at exactly the
threshold of 0.75 misses all keys with a probability of 1e-7, and closer pairs far
more rarely. In the first round a class of equal shingle sets meets one leader; in
the second, two components that share a key meet once. By then most near copies are
together. In the last round, what is left meets the groups through the table.

Two sets linked at 0.75 share at least three quarters of either one. So if each
keeps a quarter of its shingles and one more, by a common order, the kept ones
have some in common. With the rarest first, documents that merely quote the same
long passage keep different shingles and never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlens.llm.components import components
from crowdlens.llm.durable import broadcast_if_small, checkpointed, tasks_for, text_key
from crowdlens.llm.shingles import mix, shingle_set

THRESHOLD = 75  # per cent of the union
BANDS, ROWS = 60, 5
# Estimated matching bits of a pair at the threshold: 262 of 300, give or take 6.
SKETCH_BITS = BANDS * ROWS
SKETCH_WORDS = -(-SKETCH_BITS // 64)
MIN_EQUAL_BITS = 226
GROUP_BYTES = 1 << 20  # text held by one group, and by one set of queries sent to it

_RNG = np.random.default_rng(7)
_FACTOR = (_RNG.integers(0, 1 << 31, SKETCH_BITS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_OFFSET = _RNG.integers(0, 1 << 32, SKETCH_BITS, dtype=np.uint32)[:, None]

_FEATURES = pa.schema([
    ("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_shingles", pa.int64()), ("n_bytes", pa.int64()),
    ("set_a", pa.int64()), ("set_b", pa.int64()),
    ("keys", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64())),
])


def _signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The band keys and a bit sketch of a shingle set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SKETCH_BITS, np.uint32(0xFFFFFFFF))
    for start in range(0, len(short), 4096):
        np.minimum(least, (_FACTOR * short[start:start + 4096] + _OFFSET).min(axis=1), out=least)
    rows = mix(least.astype(np.uint64)).reshape(BANDS, ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        key = mix(key ^ rows[:, i])
    bits = np.packbits((rows.ravel() & np.uint64(1)).astype(np.uint8))
    sketch = np.zeros(8 * -(-len(bits) // 8), np.uint8)
    sketch[:len(bits)] = bits
    return key.view(np.int64), sketch.view(np.int64)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, key_of_text, text in zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), batch["text"]):
            text = text.as_py()
            s = shingle_set(text)
            keys, sketch = _signature(s) if len(s) else (None, None)
            total = [int(x.sum(dtype=np.uint64).view(np.int64)) for x in (s, mix(s ^ np.uint64(1)))]
            rows.append((doc_id, key_of_text, len(s), len(text or ""), *total, keys, sketch))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), _FEATURES)] if rows
            else [pa.array([], f.type) for f in _FEATURES], schema=_FEATURES)


def shingle_features(docs: DataFrame) -> DataFrame:
    """Size, fingerprint, keys and sketch of each row's shingle set."""
    return docs.select("doc_id", text_key().alias("text_key"), "text").mapInArrow(
        _features, "doc_id long, text_key long, n_shingles long, n_bytes long, set_a long, set_b long, "
                   "keys array<long>, sketch array<long>")


def _alike(x: str, y: str) -> Column:
    """Whether two bit sketches leave the threshold within reach."""
    differ = [F.bit_count(F.col(x)[i].bitwiseXOR(F.col(y)[i])) for i in range(SKETCH_WORDS)]
    return sum(differ, F.lit(0)) <= SKETCH_BITS - MIN_EQUAL_BITS


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py()).view(np.int64) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])


def _rarest(texts: DataFrame) -> DataFrame:
    """(doc_id, shingle, n, spent) for a quarter of each text's shingles and one more, the rarest first.

    ``n`` is the number of the text's shingles. Let i shingles be common to x and y:
    they are linked if (100 + t) i >= t (n_x + n_y), with t for the threshold. As all
    common ones stand at or after the first, that one's place in x must satisfy
    spent_x + t n_y <= 0 for ``spent`` = (100 + t) (place - 1) - 100 n. Shingles that only one text holds come first and lead to no other text, so they
    count but are left out.
    """
    sets = checkpointed(texts.select("doc_id", "text").mapInArrow(_shingles, "doc_id long, shingles array<long>"))
    held = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = held.join(held.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1"), "shingle")
    own = Window.partitionBy("doc_id")
    place = F.row_number().over(own.orderBy("texts", "shingle")) + F.col("n") - F.count("*").over(own)
    kept = F.floor((100 - THRESHOLD) * F.col("n") / 100) + 1
    return (shared.select("doc_id", "shingle", "n", place.alias("place"), kept.alias("kept")).where("place <= kept")
            .select("doc_id", "shingle", "n", ((100 + THRESHOLD) * (F.col("place") - 1) - 100 * F.col("n")).alias("spent")))


def _open_group(rows: pa.Table) -> pa.Table:
    """Compare the queries of one group with its members, if the union allows it."""
    ids: dict[bool, list[int]] = {True: [], False: []}
    sets: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for doc_id, text, member in zip(rows["doc_id"].to_pylist(), rows["text"], rows["member"].to_pylist()):
        ids[member].append(doc_id)
        sets[member].append(shingle_set(text.as_py()))
    links = []
    if sets[True] and sets[False]:
        union = np.unique(np.concatenate(sets[True]))
        for query, q in zip(ids[False], sets[False]):
            inside = q[np.isin(q, union, assume_unique=True)]
            if 100 * len(inside) < THRESHOLD * len(q):
                continue
            for member, m in zip(ids[True], sets[True]):
                both = int(np.isin(inside, m, assume_unique=True).sum())
                if 100 * both >= THRESHOLD * (len(q) + len(m) - both):
                    links.append((query, member))
                    break  # the members are linked with each other already
    return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})


def _confirm(routes: DataFrame, members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between queries and members of the groups they are routed to.

    ``routes``, a written table, has (query, group), ``members`` (group, doc_id), both without
    repeats; ``texts`` has (doc_id, text, n_bytes). The queries of a busy group
    are dealt over several tasks, each with its own copy of the group.
    """
    sizes = texts.select("doc_id", "n_bytes")
    tasks = tasks_for(routes.count())
    routes = routes.coalesce(tasks)
    parts = (routes.join(sizes, routes["query"] == sizes["doc_id"]).coalesce(tasks).groupBy("group")
             .agg(F.ceil(F.sum("n_bytes") / GROUP_BYTES).cast("int").alias("parts")))
    queries = routes.join(parts, "group").select(
        "group", F.pmod(F.hash("query"), F.col("parts")).alias("part"),
        F.col("query").alias("doc_id"), F.lit(False).alias("member")).coalesce(tasks)
    held = members.join(parts, "group").select(
        "group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "doc_id",
        F.lit(True).alias("member"))
    rows = queries.unionByName(held).join(texts.select("doc_id", "text"), "doc_id")
    return rows.groupBy("group", "part").applyInArrow(_open_group, "a long, b long")


def _link(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Confirmed links (a, b) among ``pairs`` (query, group), where a group is one document."""
    sides = [sketches.select(F.col("doc_id").alias(c), F.col("sketch").alias(f"{c}_sketch")) for c in ("query", "group")]
    pairs = checkpointed(pairs)
    tasks = tasks_for(pairs.count())
    near = checkpointed(pairs.coalesce(tasks).join(sides[0], "query").coalesce(tasks).join(sides[1], "group")
                        .where(_alike("query_sketch", "group_sketch")).select("query", "group"))
    leaders = near.select("group").distinct().select("group", F.col("group").alias("doc_id"))
    return checkpointed(_confirm(near, leaders, texts))


def _labelled(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` with ``component``, as far as ``links`` join them."""
    found = components(links)
    return checkpointed(classes.join(found, classes["doc_id"] == found["node"], "left").select(
        "doc_id", "keys", "sketch", "n_bytes", F.coalesce("component", "doc_id").alias("component")))


def _components(docs: DataFrame) -> DataFrame:
    """(row, doc_id, text_key, n_shingles, component_id) for every row of ``docs``; see ``near_duplicates``."""
    features = checkpointed(shingle_features(docs).withColumn("row", F.monotonically_increasing_id()))
    filled = features.where("n_shingles > 0")
    # a class of equal sets goes by its first row; below, doc_id is that row's number
    classes = filled.groupBy("set_a", "set_b").agg(F.min("row").alias("class_id"), F.min("doc_id").alias("least_id"))
    firsts = (filled.join(classes.select(F.col("class_id").alias("row")), "row", "left_semi")
              .select(F.col("row").alias("doc_id"), "text_key", "keys", "sketch", "n_bytes"))

    # keys held by one class only lead nowhere; that is most of them
    keyed = firsts.select("doc_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last")
    met = checkpointed(keyed.join(shared.select("key", "leader"), "key").groupBy("doc_id", "leader").count())
    candidates = checkpointed(firsts.join(met.select("doc_id").distinct(), "doc_id", "left_semi"))
    texts = checkpointed(docs.select(text_key().alias("text_key"), "text")
                         .join(broadcast_if_small(candidates.select("doc_id", "text_key", "n_bytes")), "text_key")
                         .dropDuplicates(["doc_id"]).drop("text_key"))

    # first round: every class against the one leader with which it shares most keys
    nearest = F.max_by("leader", F.struct("count", F.bitwise_not("leader"))).alias("group")
    pairs = met.where("doc_id <> leader").groupBy(F.col("doc_id").alias("query")).agg(nearest)
    links = _link(pairs, candidates, texts)

    # second round: components that share a key, by the two members with most keys in common
    labelled = _labelled(candidates, links)
    seats = (labelled.select("component", "doc_id", F.explode("keys").alias("key"))
             .groupBy("key", "component").agg(F.min("doc_id").alias("query")))
    firsts_at = seats.groupBy("key").agg(F.min(F.struct("component", "query")).alias("first"),
                                         F.max("component").alias("last")).where("first.component < last")
    pairs = (seats.join(firsts_at, "key").where("component > first.component")
             .groupBy("component", F.col("first.component").alias("other"), "query", F.col("first.query").alias("group"))
             .count().groupBy("component", "other")
             .agg(F.max_by(F.struct("query", "group"), F.struct("count", "query", "group")).alias("pair")))
    links = checkpointed(links.unionByName(_link(pairs.select("pair.*"), candidates, texts)))

    # last round: components are groups, cut by size; classes that share a key with another
    # component meet the groups of larger components through the rarest shingles
    labelled = _labelled(candidates, links)
    at_key = labelled.select("component", "doc_id", F.explode("keys").alias("key"))
    several = at_key.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    still_open = at_key.join(several, "key").select("doc_id").distinct()
    rarest = _rarest(texts.join(still_open, "doc_id", "left_semi"))
    sizes = labelled.groupBy("component").agg(
        F.count("*").alias("n"), F.greatest(F.ceil(F.sum("n_bytes") / GROUP_BYTES), F.lit(1)).alias("cuts"))
    members = checkpointed(labelled.join(sizes, "component").select(
        F.xxhash64("component", F.pmod(F.hash("doc_id"), "cuts")).alias("group"),
        "doc_id", F.struct("n", "component").alias("rank")))
    held = checkpointed(rarest.join(members, "doc_id"))
    queries = held.select("shingle", F.col("doc_id").alias("query"), "rank", "n", "spent")
    unions = held.groupBy("shingle", "group").agg(
        F.first("rank").alias("group_rank"), F.min("n").alias("least_n"), F.min("spent").alias("least_spent"))
    within_reach = (F.col("spent") + THRESHOLD * F.col("least_n") <= 0) & (F.col("least_spent") + THRESHOLD * F.col("n") <= 0)
    routes = checkpointed(queries.join(unions, "shingle").where((F.col("rank") < F.col("group_rank")) & within_reach)
                          .select("query", "group").distinct())
    members = members.select("group", "doc_id")
    wanted = members.join(routes.select("group").distinct(), "group", "left_semi")
    more = checkpointed(_confirm(routes, wanted, texts))
    found = checkpointed(components(links.unionByName(more)))

    ids = classes.join(found, classes["class_id"] == found["node"], "left")
    linked = ids.where("component IS NOT NULL").groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = ids.join(linked, "component", "left").select(
        "set_a", "set_b", F.when(F.col("component").isNull(), F.col("least_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("component", "class_id").alias("component"))
    return features.select("row", "doc_id", "text_key", "n_shingles", "set_a", "set_b").join(
        named, ["set_a", "set_b"], "left").select(
        "row", "doc_id", "text_key", "n_shingles", F.coalesce("component", "row").alias("component"),
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Rows are linked when their texts share at least 75 % of the union of their
    distinct five-word shingles; ``component_id`` is the smallest ``doc_id``
    reachable by links, or null if no row there has one. A null or blank text has no
    shingles and stands alone. Rows that repeat a ``doc_id`` are compared one by one,
    each by its own text.
    """
    return _components(docs).select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component: one with the smallest ``doc_id``.

    Rows that repeat both id and text count as one, blank ones too.
    """
    found = _components(docs)
    first = F.min_by(F.struct("doc_id", "text_key"), F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    keep = checkpointed(found.groupBy("component").agg(first.alias("kept")).select("kept.text_key"))
    rows = docs.select(F.struct("*").alias("row"), text_key().alias("text_key"))  # no clash with columns of docs
    left = rows.join(keep.distinct(), "text_key", "left_semi")
    if found.groupBy("text_key").count().where("count > 1").isEmpty():
        return left.select("row.*")
    return left.dropDuplicates(["text_key"]).select("row.*")  # rows that repeat both id and text


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))

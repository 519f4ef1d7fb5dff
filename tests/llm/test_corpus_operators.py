"""Corpus operators against brute force on small tables.

All texts are made up for the tests. ``ODD`` holds a null and an empty text, a
text without letters, a repeated row, a row without id, and a column whose name
an operator might use itself.
"""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crowdlens.llm import (decontaminate, language_id, line_dedup, ngram_join, packing, reshard, token_counts,
                           toxicity, url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep string"
RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefghij", k=5)) for _ in range(400)]
PROSE = [" ".join(RNG.choices(WORDS, k=60)) for _ in range(12)]
ODD = [
    (1, PROSE[0], "en", "a", 1, "x"), (2, PROSE[0], "en", "a", 1, "x"),                  # equal texts
    (3, PROSE[0] + " one more word", "en", None, 1, "x"),                                # a near copy
    (4, None, None, "b", None, None), (5, "", "en", "b", 0, "x"), (6, "... 123\n", "en", "b", 8, "x"),
    (7, PROSE[1] + "\nThe same long line\n" + PROSE[2], "en", "a", 1, "x"),
    (8, " the SAME long line \nshort\nshort", "en", "c", 1, "x"), (8, " the SAME long line \nshort\nshort", "en", "c", 1, "x"),
    (None, PROSE[3], "en", "c", 1, "x"), (9, "Élan vital Élan\nélan vital élan", "fr", "c", 1, "x"),
    (10, " ".join(PROSE[4:10]), "en", "a", 1, "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD, SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def ids(df):
    return sorted((r["doc_id"] for r in df.select("doc_id").collect()), key=lambda x: (x is None, x))


def test_repeated_lines_go_except_in_the_first_document(docs, nothing):
    rows = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(docs).collect()}
    assert rows[8] == "short\nshort"  # short lines stay
    assert rows[7] == ODD[6][1] and rows[1] == PROSE[0] and rows[2] == ""
    assert rows[9] == ODD[10][1]  # letters beyond A-Z keep their case, so these lines differ
    assert rows[4] is None and rows[5] == "" and rows[None] == PROSE[3]
    assert line_dedup.dedup_lines(docs).columns == docs.columns
    assert line_dedup.dedup_lines(docs).count() == len(ODD)
    assert line_dedup.dedup_lines(nothing).count() == 0


def test_lines_beyond_the_first_bitmap_word(spark):
    lines = [f"line number {i:05d}" for i in range(200)]
    pair = spark.createDataFrame([(1, "\n".join(lines[::3])), (2, "\n".join(lines))], "doc_id long, text string")
    rows = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(pair).collect()}
    assert rows[2].split("\n") == [x for i, x in enumerate(lines) if i % 3]


def test_near_duplicates_share_a_component(docs, nothing):
    found = {(r["doc_id"], r["component_id"]) for r in ngram_join.near_duplicates(docs).collect()}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (7, 7), (8, 8), (10, 10)} <= found
    assert ids(ngram_join.drop_near_duplicates(docs)) == [1, 4, 5, 6, 7, 8, 9, 10, None]  # the repeated row 8 stays once
    assert ngram_join.near_duplicates(nothing).count() == 0


def test_chains_of_near_duplicates_are_one_component(spark):
    """Each text is alike to its neighbours only, so one link to a leader cannot join them all."""
    def window(chain, start):
        return " ".join(f"{chain}{i}" for i in range(start, start + 60))

    rows = [((i * 7) % 24, window("near", 3 * i)) for i in range(24)]
    rows += [(100 + i, window("far", 10 * i)) for i in range(4)]  # 46 of 66 shingles in common: no link
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {
        **{i: 0 for i in range(24)}, **{100 + i: 100 + i for i in range(4)}}


def test_benchmark_passages_are_found_whatever_the_block_size(spark, docs, monkeypatch):
    words = PROSE[1].split()
    items = spark.createDataFrame(
        [(1, " ".join(words[10:25]).upper()), (2, "Élan vital"), (3, None), (4, ""), (None, PROSE[3]), (1, PROSE[11])],
        "item_id long, text string")
    expected = {7: (15, ["1"]), 9: (2, ["2"]), None: (60, [])}
    for size in (1 << 20, 100):
        monkeypatch.setattr(decontaminate, "ITEM_BLOCK_BYTES", size)
        found = decontaminate.benchmark_passages(docs, items).select("*", decontaminate.covered_words().alias("n")).collect()
        assert len(found) == len(ODD)
        assert {r["doc_id"]: (r["n"], r["items"]) for r in found if r["spans"]} == expected
    assert 7 not in ids(decontaminate.drop_contaminated(docs, items))
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == len(ODD)


def test_packing_keeps_texts_whole_and_conflicts_apart(docs, nothing):
    rows = packing.pack_documents(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), capacity=100).collect()
    texts = {r[0]: r for r in ODD}
    by_doc, by_bin = {}, {}
    for r in sorted(rows, key=lambda r: r["part"]):
        by_doc.setdefault(r["doc_id"], []).append(texts[r["doc_id"]][1][r["start"]:r["end"]])
        by_bin.setdefault(r["sequence_id"], []).append(r)
    assert {d: "".join(parts) for d, parts in by_doc.items()} == {d: t[1] for d, t in texts.items() if d and (t[1] or "").strip()}
    for held in by_bin.values():
        sources = [texts[r["doc_id"]][3] for r in held if texts[r["doc_id"]][3]]
        assert sum(r["n_words"] for r in held) <= 100 and len(sources) == len(set(sources))
    assert packing.pack_documents(nothing).count() == 0


def test_pieces_keep_their_own_text_without_or_with_repeated_ids(spark):
    rows = [(None, PROSE[0], "a"), (None, PROSE[1], "b"), (1, PROSE[2], "c"), (1, "x" + PROSE[3], "d"), (2, PROSE[4], "e"), (2, PROSE[4], "e")]
    found = packing.training_sequences(spark.createDataFrame(rows, "doc_id long, text string, source string"), 100).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in found) == sorted((d or 0, t) for d, t, _ in rows)


def test_best_fit_passes_over_conflicting_bins():
    bins = packing.Bins(10)
    assert [bins.place(7, 1, 0), bins.place(6, 2, 1), bins.place(3, 1, 0), bins.place(1, 4, 1)] == [0, 1, 1, 0]


def test_flow_moves_the_fewest_bytes_and_shards_end_equal(spark, docs, nothing):
    assert reshard.least_moves([10, 0, 5], [5, 5, 5]) == {(0, 0): 5, (0, 1): 5, (2, 2): 5}
    # sending from 1 to 0 directly costs 9 a byte, through shard 2's bytes only 2
    flow = reshard.least_moves([0, 12, 3], [8, 4, 3], [[0, 1, 9], [9, 0, 1], [1, 9, 0]])
    assert sum(v for (i, j), v in flow.items() if i == 1) == 12 and flow[2, 0] == 3
    many = spark.createDataFrame([(i, "x" * (i % 50), i % 3) for i in range(600)], "doc_id long, text string, old_shard int")
    load = [r[1] for r in reshard.reshard(many, 4).groupBy("new_shard").agg(F.sum("size")).collect()]
    assert len(load) == 4 and max(load) - min(load) <= 50
    assert reshard.reshard(nothing.withColumn("old_shard", F.lit(None).cast("int"))).count() == 0
    assert reshard.reshard(docs.withColumn("old_shard", F.lit(None).cast("int"))).count() == len(ODD)


def test_rewritten_shards_hold_every_document_with_its_own_columns(spark, tmp_path):
    rows = [(i, "x" * (i % 50), f"block {i}", -i, i % 7, None if i % 9 == 0 else i % 3) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, block string, size long, new_shard long, old_shard int")
    table.write.partitionBy("old_shard").parquet(str(tmp_path / "layout"))
    shards = reshard.rewrite_shards(spark, str(tmp_path / "layout"), 4).collect()
    held = [spark.read.parquet(r["path"]).select(table.columns[:5]).collect() for r in shards]
    assert sorted(tuple(r) for part in held for r in part) == [r[:5] for r in rows]
    load = [sum(len(r["text"]) + 1 for r in part) for part in held]
    assert len(load) == 4 and max(load) - min(load) <= 50


def test_balanced_shards_are_read_from_the_written_files(spark, docs, nothing, tmp_path, monkeypatch):
    docs.write.parquet(str(tmp_path / "some/documents.parquet"))
    nothing.write.parquet(str(tmp_path / "none/documents.parquet"))
    written = []
    rewrite = reshard.rewrite_shards
    monkeypatch.setattr(reshard, "rewrite_shards", lambda *a: written.append(rewrite(*a)) or written[-1])
    found = reshard.balanced_shards(spark, str(tmp_path / "some")).collect()
    assert ids(docs) == sorted((r["doc_id"] for r in found), key=lambda x: (x is None, x))
    for shard in written[0].collect():
        here = sorted(r["slot"] for r in found if r["shard"] == shard["shard"])
        assert here == list(range(spark.read.parquet(shard["path"]).count() if shard["path"] else 0))
    assert reshard.balanced_shards(spark, str(tmp_path / "none")).count() == 0


def test_token_counts_cross_blocks(spark, tmp_path):
    tokens = np.array([5, 9, 9, 1, 2, 3, 9, 4], "<u2")
    assert token_counts.separators(tokens, 9, block=2).tolist() == [1, 2, 6]
    (tmp_path / "f").write_bytes(tokens.tobytes())
    (tmp_path / "empty").write_bytes(b"")
    out = token_counts.count_tokens(spark, str(tmp_path), 9, 2, 1).orderBy("nth").collect()
    assert [r["n_tokens"] for r in out] == [1, 0, 3, 1] and [r["head"] for r in out] == [[5], [], [1], [4]]


@pytest.mark.parametrize("width, end_id", [(1, 7), (2, 50256), (2, 0), (2, 0x0707), (4, 2)])
def test_documents_across_the_ranges_of_one_file(spark, tmp_path, width, end_id):
    """Random token ids, with many that share bytes with the separator, in ranges of 50 bytes."""
    rng = np.random.default_rng(width + end_id)
    near = [end_id, end_id & 255, end_id >> 8, (end_id & 255) << 8 | end_id >> 8, 1, 200]
    files = {}
    for i in range(6):
        tokens = rng.choice(np.array(near) % 256 ** width, 150 + i).astype(f"<u{width}")
        tokens[60:100] = 3  # longer than a range
        data = tokens.tobytes() + b"\7" * (i % width)  # and a cut-off token
        data = b"\xef\xbb\xbf" + data[3:] if i == 5 else data
        (tmp_path / f"part-{i}").write_bytes(data)
        files[f"part-{i}"] = np.frombuffer(data, f"<u{width}", len(data) // width).tolist()
    expected = []
    for name, tokens in files.items():
        start = nth = 0
        while start < len(tokens):
            end = tokens.index(end_id, start) if end_id in tokens[start:] else len(tokens)
            expected.append((name, nth, start, end - start, tokens[start:end][:3]))
            start, nth = end + 1, nth + 1
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", 50)
        spark.conf.set("spark.sql.files.openCostInBytes", 0)
        found = token_counts.count_tokens(spark, str(tmp_path), end_id, width, 3).collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert sorted((r["path"].split("/")[-1], *r[1:]) for r in found) == expected


def test_url_rules_and_odd_addresses(spark):
    urls = ["http://A.Example.ORG/es/x?q", "https://example.org/en/12#t", "http://x.org/y", "http://x.com/fr/", "x.com/de/",
            None, "http://x.net", "http://notexample.org/es/"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert got[0] == ("a.example.org", "/es/x", "example.org/es/", "block") and got[1][2:] == ("example.org/en/1", "block")
    assert got[2][2:] == ("org/", "allow") and got[3][2:] == ("com/fr/", "allow") and got[7][2] == "org/"
    assert got[4][:3] == got[5][:3] == ("", "", None) and got[6][:3] == ("x.net", "", None)
    assert {r["verdict"] for r in rows} <= {"allow", "block"}
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_languages_of_held_out_texts(spark, docs, nothing):
    letters = {"xx": "abcde", "yy": "vwxyz"}
    texts = [(i, "".join(RNG.choices(letters[lang] + " ", k=80)), lang) for i in range(20) for lang in letters]
    examples = spark.createDataFrame(texts[:30], "doc_id long, text string, lang string")
    found = language_id.identify(spark.createDataFrame(texts[30:], examples.schema), examples).collect()
    assert [r["lang_pred"] for r in found] == [t[2] for t in texts[30:]]
    odd = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, examples).collect()}
    assert odd[4] == odd[5] == odd[6] == "und" and odd[1] == "xx"
    assert language_id.identify(docs, nothing).where("lang_pred <> 'und'").count() == 0


def test_code_lengths_are_a_probability_distribution():
    counts = np.zeros(language_id.CONTEXTS, np.int64)
    for codes in language_id.trigram_codes("abracadabra and other words"):
        np.add.at(counts, codes, 1)
    bits = language_id.code_lengths(counts).reshape(-1, language_id.SYMBOLS).astype(float)
    assert np.allclose(np.exp2(-bits).sum(axis=1), 1, atol=1e-3)


def test_toxic_texts_are_found(spark, docs, nothing):
    rows = [(i, PROSE[i % 12] + f" {WORDS[i]} " + ("vilewordx" if i % 4 == 0 else ""), i % 4 == 0) for i in range(120)]
    table = spark.createDataFrame([(i, t, "row") for i, t, _ in rows], "doc_id long, text string, tokens string")
    labels = spark.createDataFrame([(i, i % 2, int(y)) for i, _, y in rows if i < 80] + [(81, None, 1)],
                                   "doc_id long, quality int, toxic int")
    kept = toxicity.drop_toxic(table, labels)
    assert kept.columns == table.columns and ids(kept) == [i for i, _, y in rows if not y]
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == len(ODD)

"""Several rows under one doc_id, each with a text of its own (all made up)."""

import hashlib
import re

import pytest

from crowdlens.llm import decontaminate, line_dedup

PASSAGE = "one two three four five six seven eight nine ten eleven"
CLEAN = "not a word of it is from any test at all"
ROWS = [(1, PASSAGE), (1, CLEAN), (2, "the first shared line\nonly in two"), (3, "a line of three alone\nthe FIRST shared line "),
        (3, "the first shared line\nanother line of three alone"), (None, PASSAGE), (None, None), (4, "")]


@pytest.fixture()
def folder(spark, tmp_path):
    spark.createDataFrame(ROWS, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    items = [("a", PASSAGE.upper()), ("b", "words that no document holds")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("block_bytes", [1 << 21, 30])
def test_only_the_row_with_the_passage_is_contaminated(spark, folder, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "ITEM_BLOCK_BYTES", block_bytes)
    got = decontaminate.contamination_report(spark, folder).collect()
    item, none = (hashlib.sha256(x).hexdigest() for x in (b"a", b""))
    want = [(i, len(re.findall(r"\w+", t or "")), 11 if t == PASSAGE else 0, int(t == PASSAGE),
             item if t == PASSAGE else none, t == PASSAGE) for i, t in ROWS]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    left = decontaminate.drop_contaminated(docs, items)
    assert sorted(map(tuple, left.collect()), key=str) == sorted([r for r in ROWS if r[1] != PASSAGE], key=str)


def test_each_text_loses_its_own_lines(spark, folder):
    kept = ["only in two", "a line of three alone", "another line of three alone"]
    texts = [PASSAGE, CLEAN, "the first shared line\nonly in two", *kept[1:], PASSAGE, "", ""]
    got = line_dedup.line_dedup_digest(spark, folder).collect()
    want = [(i, len((old or "").split("\n")), len((old or "").split("\n")) - len(new.split("\n")),
             hashlib.sha256(new.encode()).hexdigest()) for (i, old), new in zip(ROWS, texts)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)

"""Near duplicates against a comparison of all pairs of small, made-up texts."""

import random
import re

import pytest

from crowdlens.llm import ngram_join

RNG = random.Random(11)


def words(n):
    return ["".join(RNG.choices("abcdefghijkl", k=6)) for _ in range(n)]


def changed(text, n):
    text = list(text)
    for _ in range(n):
        text[RNG.randrange(len(text))] = words(1)[0]
    return text


def made_up():
    """Copies with a few changes, chains of them, one large group, and texts that quote one long passage."""
    texts = []
    for _ in range(25):
        base = words(RNG.randrange(3, 200))
        texts += [changed(base, i // 2) for i in range(RNG.randrange(1, 6))]
    center, passage = words(140), words(90)
    texts += [changed(center, RNG.randrange(1, 6)) for _ in range(150)]
    texts += [passage + words(RNG.randrange(15, 60)) for _ in range(80)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    RNG.shuffle(rows)
    rows = [(i, text) for i, (_, text) in enumerate(rows)]
    # ids that stand for several texts, rows without id, blank texts, equal texts
    return rows + [(7, rows[40][1]), (7, "something else altogether, five words"), (None, rows[3][1]), (None, None),
                   (900, ""), (901, rows[3][1].upper()), (902, rows[3][1]), (902, rows[3][1])]


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and group[i] != group[j] and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return [(r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)], len(set(group))


@pytest.fixture(scope="module")
def case(spark):
    rows = made_up()
    return rows, spark.createDataFrame(rows, "doc_id long, text string").repartition(5)


def test_components_equal_a_comparison_of_all_pairs(case):
    rows, docs = case
    assert sorted(map(tuple, ngram_join.near_duplicates(docs).collect()), key=str) == sorted(brute(rows)[0], key=str)


def test_one_row_of_each_component_stays(case):
    rows, docs = case
    left = ngram_join.drop_near_duplicates(docs).collect()
    assert len(left) == brute(rows)[1]
    assert brute([tuple(r) for r in left])[1] == len(left)


def test_small_groups_and_lots_change_nothing(case, monkeypatch):
    rows, docs = case
    monkeypatch.setattr(ngram_join, "GROUP_BYTES", 5_000)
    assert sorted(map(tuple, ngram_join.near_duplicates(docs).collect()), key=str) == sorted(brute(rows)[0], key=str)

"""Stream jobs over a feed cut into many files, stopped and restarted midway,
against brute-force counts of the same rows."""

import datetime as dt
import os
import tempfile

import pytest

from crowdlens.functions.labels import NO_WORDS, YES_WORDS
from crowdlens.streaming import activity, compiled, feed, votes

UTC = dt.timezone.utc
SCHEMA = ("response_id bigint, QuestionNum bigint, SurveyVersion int, ByWho bigint, SurveyAnswer string, "
          "ActualAnswer string, submitted_at timestamp, arrived_at timestamp")


def _rows():
    """Made-up responses over five days: copies in later files, late and very
    late arrivals, null keys and raters, padded and junk answers."""
    base = dt.datetime(2024, 3, 4, tzinfo=UTC)
    answers = ["Yes", " no\t", "UNIONABLE", "maybe", None, "0", "t", "Non-Unionable", "", "\nY "]
    rows = []
    for i in range(60):
        sub = base + dt.timedelta(hours=2 * i + (i % 3))
        delay = dt.timedelta(minutes=5)
        if i % 11 == 0:
            delay = dt.timedelta(hours=30)      # late, still counts
        if i % 17 == 0:
            delay = dt.timedelta(days=3)        # too late for its day
        rows.append((1000 + i, None if i == 7 else 10 + i % 6, None if i == 13 else 1 + i % 4,
                     None if i % 19 == 0 else 500 + i % 5, answers[i % len(answers)], "Yes",
                     sub, sub + delay))
    return rows


def _feed_files(rows, n_files):
    ordered = sorted(rows, key=lambda r: (r[7], r[0]))
    copies = [r for r in ordered if r[0] % 9 == 0]
    cuts = [ordered[k * len(ordered) // n_files:(k + 1) * len(ordered) // n_files] for k in range(n_files)]
    # a copy of some responses is delivered again in the next file (same values)
    for k in range(n_files - 1):
        cuts[k + 1] = sorted(cuts[k + 1] + [r for r in copies if r in cuts[k]], key=lambda r: (r[7], r[0]))
    return cuts


def _write_file(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="crowdlens-stream-")


def _vote(a):
    w = (a or "").strip().lower() if a is not None else None
    if w in YES_WORDS:
        return 1
    if w in NO_WORDS:
        return 0
    return None


def _too_late(r):
    """Arrived more than one day after its UTC submission day ended."""
    closes = dt.datetime.combine(r[6].date(), dt.time(), tzinfo=UTC) + dt.timedelta(days=2)
    return r[7] > closes


def _run_in_two_parts(spark, scratch, step):
    """Feed the first half of the files, run, add the rest, run again."""
    files = _feed_files(_rows(), 6)
    src = os.path.join(scratch, "feed")
    for part in files[:3]:
        _write_file(spark, src, part)
    step(feed.read_feed(spark, src, max_files_per_trigger=1))
    for part in files[3:]:
        _write_file(spark, src, part)
    step(feed.read_feed(spark, src, max_files_per_trigger=1))
    return src


def test_compiled_table_has_each_response_once_after_restart(spark, scratch):
    table, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    _run_in_two_parts(spark, scratch, lambda f: compiled.compile_feed(f, table, ck))
    got = compiled.read_compiled(spark, table).collect()
    want = {r[0] for r in _rows()}
    assert sorted(r["response_id"] for r in got) == sorted(want)


def test_question_votes_equal_batch_counts(spark, scratch):
    log, ck = os.path.join(scratch, "changes"), os.path.join(scratch, "ck")
    _run_in_two_parts(spark, scratch, lambda f: votes.update_question_votes(f, log, ck))
    got = {(r["SurveyVersion"], r["QuestionNum"]): (r["n_total"], r["n_yes"], r["n_no"], r["n_null"])
           for r in votes.current_question_votes(spark, log).collect()}
    want = {}
    for r in _rows():
        if r[1] is None or r[2] is None:
            continue
        t, y, n, u = want.get((r[2], r[1]), (0, 0, 0, 0))
        v = _vote(r[4])
        want[(r[2], r[1])] = (t + 1, y + (v == 1), n + (v == 0), u + (v is None))
    assert got == want


def test_daily_activity_drops_late_rows_and_never_revises_a_day(spark, scratch):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    src = _run_in_two_parts(spark, scratch, lambda f: activity.emit_closed_days(f, out, ck))
    emitted = activity.read_emitted(spark, out)
    emitted_days = [r["day"] for r in emitted.collect()] if emitted is not None else []
    assert len(emitted_days) == len(set(emitted_days))
    assert emitted_days, "a five-day feed closes its first days while streaming"
    activity.close_open_days(spark, spark.read.parquet(src), out)
    got = {r["day"]: (r["n_responses"], r["n_raters"]) for r in activity.read_daily_activity(spark, out).collect()}
    assert len(got) == len(emitted_days) + spark.read.parquet(f"{out}/closed").count()
    per_day = {}
    for r in _rows():
        day = r[6].date()
        if _too_late(r):
            continue
        ids, raters = per_day.setdefault(day, (set(), set()))
        ids.add(r[0])
        if r[3] is not None:
            raters.add(r[3])
    want = {d: (len(i), len(u)) for d, (i, u) in per_day.items()}
    assert got == want


def test_batch_daily_activity_matches_stream_rule(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    got = {r["day"]: r["n_responses"] for r in activity.daily_activity(df).collect()}
    late = [r for r in _rows() if _too_late(r)]
    assert 0 < len(late) < len(_rows())
    assert sum(got.values()) == len(_rows()) - len(late)


def test_table_feed_reads_a_single_file_or_a_folder_table(spark, scratch):
    rows = _rows()
    folder_table = os.path.join(scratch, "tables", "judgments.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(folder_table)
    single = os.path.join(scratch, "single")
    os.makedirs(single)
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(scratch, "one"))
    part = [f for f in os.listdir(os.path.join(scratch, "one")) if f.endswith(".parquet")][0]
    os.link(os.path.join(scratch, "one", part), os.path.join(single, "judgments.parquet"))
    for base in (os.path.dirname(folder_table), single):
        table, ck = os.path.join(base, "out"), os.path.join(base, "ck")
        compiled.compile_feed(feed.read_table_feed(spark, base, "judgments"), table, ck)
        assert compiled.read_compiled(spark, table).count() == len(rows)


def test_rows_days_out_of_order_are_neither_lost_nor_doubled(spark, scratch):
    """Made-up responses: the newest file comes first, older ones with copies
    follow after a restart."""
    rows = sorted(_rows(), key=lambda r: r[7])
    old, new = rows[:30], rows[30:]
    folder, table, log = (f"{scratch}/{x}" for x in ("late_feed", "late_table", "late_votes"))
    for part in (new, old + new[:5], old[:10]):
        _write_file(spark, folder, part)
        compiled.compile_feed(feed.read_feed(spark, folder), table, f"{scratch}/late_ck1")
        votes.update_question_votes(feed.read_feed(spark, folder), log, f"{scratch}/late_ck2")
    ids = [r[0] for r in compiled.read_compiled(spark, table).select("response_id").collect()]
    assert sorted(ids) == sorted(r[0] for r in rows)
    total = sum(r["n_total"] for r in votes.current_question_votes(spark, log).collect())
    assert total == sum(r[1] is not None and r[2] is not None for r in rows)

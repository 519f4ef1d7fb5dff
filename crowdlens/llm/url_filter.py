"""Accept or reject web addresses.

Rules on host and path decide first, the longest fitting one wins. All other
addresses are judged by two character models, one of accepted and one of
rejected addresses, learned from those that a rule has settled. Each is a
Markov model of variable order: a character's probability after the last three
characters is smoothed by the one after two, one and none. The difference of
the log-likelihoods, per character, is held against a cut that is calibrated on
the settled addresses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlens.llm.durable import checkpointed
from crowdlens.llm.line_dedup import ascii_lower

# (host, start of the path, verdict); a rule also holds for all subdomains.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
ORDER = 3
# Characters the models tell apart; digits count as one, all others as another.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0.-_/%~"
CUT_STEPS = 200


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return ascii_lower(host), path


def fitting_rule(host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, as ``host/path`` text, and its verdict; else nulls."""
    rule = verdict = F.lit(None).cast("string")
    for rule_host, start, says in sorted(RULES, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        rule = F.when(fits, rule_host + start).otherwise(rule)
        verdict = F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _symbols(host: Column, path: Column) -> Column:
    """Host and path in the models' alphabet."""
    known = F.regexp_replace(F.lower(F.concat(host, path)), "[0-9]", "0")
    return F.regexp_replace(known, r"[^a-z0.\-_/%]", "~")


def _grams(texts: DataFrame, *keep: str) -> DataFrame:
    """One row per character, with the ``ORDER`` characters before it."""
    padded = F.concat(F.lit("^" * ORDER), "symbols", F.lit("$"))
    places = F.sequence(F.lit(1), F.length("symbols") + 1)
    return texts.select(*keep, padded.alias("padded"), F.explode(places).alias("at")).select(
        *keep, F.substring(F.col("padded"), F.col("at"), F.lit(ORDER + 1)).alias("gram"))


def log_ratios(texts: DataFrame) -> DataFrame:
    """(gram, ratio): log of the character's probability in accepted over rejected addresses.

    ``texts`` has ``symbols`` and the weights ``n_allow`` and ``n_block``. Each
    order's estimate leans on the next shorter one as on five more observations.
    There are at most (len(ALPHABET) + 2) ** (ORDER + 1) grams, whatever the input.
    """
    grams = _grams(texts, "n_allow", "n_block").groupBy("gram").agg(
        F.sum("n_allow").alias("n_allow"), F.sum("n_block").alias("n_block"))
    lean = 5.0
    logs = {}
    for side in ("n_allow", "n_block"):
        p = F.lit(1.0 / (len(ALPHABET) + 1))
        for order in range(1, ORDER + 1):
            context = F.substring("gram", ORDER + 1 - order, order)
            seen = F.sum(side).over(Window.partitionBy(F.substring("gram", ORDER + 1 - order, order + 1)))
            p = (seen + lean * p) / (F.sum(side).over(Window.partitionBy(context)) + lean)
        logs[side] = F.log(p)
    return grams.select("gram", (logs["n_allow"] - logs["n_block"]).alias("ratio"))


def _cut(scores: DataFrame) -> float:
    """The score with the lowest mean of both error rates on settled addresses."""
    step = F.floor(F.greatest(F.lit(-5.0), F.least(F.lit(5.0), F.col("score"))) * (CUT_STEPS / 10))
    rows = scores.groupBy(step.alias("step")).agg(F.sum("n_allow"), F.sum("n_block")).orderBy("step").collect()
    allowed, blocked = sum(r[1] for r in rows), sum(r[2] for r in rows)
    if not allowed or not blocked:
        return float("-inf")
    lost = kept = 0
    best = (1.0, float("-inf"))
    for step, n_allow, n_block in rows:
        best = min(best, (lost / allowed + 1 - kept / blocked, step / (CUT_STEPS / 10)))
        lost, kept = lost + n_allow, kept + n_block
    return best[1]


def judge_urls(pages: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict, score), one row per row of ``pages``.

    ``score`` is the mean log-ratio per character; an address below the cut is
    blocked unless a rule says otherwise. Without both accepted and rejected
    examples nothing but the rules can block. Null addresses are judged as empty.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, said = fitting_rule(F.col("host"), F.col("path"))
    rows = rows.select("*", rule.alias("rule"), said.alias("said"), _symbols(F.col("host"), F.col("path")).alias("symbols"))
    texts = checkpointed(rows.groupBy("symbols").agg(
        F.count_if(F.col("said") == "allow").alias("n_allow"), F.count_if(F.col("said") == "block").alias("n_block")))
    scores = checkpointed(
        _grams(texts, "symbols", "n_allow", "n_block").join(F.broadcast(log_ratios(texts)), "gram")
        .groupBy("symbols", "n_allow", "n_block").agg(F.avg("ratio").alias("score")))
    model = F.when(F.col("score") < _cut(scores), "block").otherwise("allow")
    return rows.join(scores.select("symbols", "score"), "symbols", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("said", model).alias("verdict"), "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's address."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"))

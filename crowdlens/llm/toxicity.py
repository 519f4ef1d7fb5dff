"""Toxicity prediction with a chain of linear classifiers.

The label columns are predicted in a fixed order. Each one has a logistic
regression over the words of a text; from the second on, the probabilities of
the earlier labels are features too. During training those probabilities come
from models that have not seen the row, so that a later model learns how far
the earlier ones can be trusted on new texts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm.durable import checkpointed

CATEGORIES = ("quality", "toxic")
TRAINING_ROWS = 20_000  # about as many labelled texts are read for training, chosen by a hash of their id
VOCABULARY = 2_000
MIN_TEXTS = 5
FOLDS = 3
FIT_TASKS = 1
CUT = 0.5


@dataclass
class ToxicityChain:
    """Fitted models in the order of their categories; ``words`` may be empty."""

    words: list[str] = field(default_factory=list)
    models: dict[str, LogisticRegressionModel] = field(default_factory=dict)


def _tokens(rows: DataFrame) -> DataFrame:
    """Adds ``tokens``, the lower-case words of ``text``; none for null."""
    cut = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2)
    return cut.transform(rows.withColumn("text", F.coalesce("text", F.lit("")))).drop("text")


def _counted(rows: DataFrame, words: list[str]) -> DataFrame:
    seen = CountVectorizerModel.from_vocabulary(words, inputCol="tokens", outputCol="bag")
    return seen.setBinary(True).transform(rows).drop("tokens")


def _telling_words(rows: DataFrame, categories: tuple[str, ...]) -> list[str]:
    """The words whose presence goes most clearly with any of the labels."""
    totals = rows.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    words = rows.select(*categories, F.explode(F.array_distinct("tokens")).alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).where(F.col("n") >= MIN_TEXTS)
    # squared difference between seen and expected label counts, over the expected variance
    scores = [(F.col(c) - F.col("n") * share) ** 2 / (F.col("n") * share * (1 - share))
              for c in categories if 0 < (share := (totals[c] or 0) / max(totals["n"], 1)) < 1]
    if not scores:
        return []
    best = F.greatest(*scores, F.lit(0.0))
    return [r["word"] for r in words.orderBy(best.desc(), "word").limit(VOCABULARY).select("word").collect()]


def _fit(rows: DataFrame, category: str, earlier: list[str]) -> LogisticRegressionModel:
    inputs = VectorAssembler(inputCols=["bag", *[f"p_{c}" for c in earlier]], outputCol="features")
    # the L1 penalty leaves only words that carry weight across many texts
    learner = LogisticRegression(labelCol=category, regParam=0.002, elasticNetParam=1.0, maxIter=30, tol=1e-4,
                                 family="binomial")
    return learner.fit(inputs.transform(rows).select(category, "features").coalesce(FIT_TASKS))


def _predict(rows: DataFrame, model: LogisticRegressionModel, category: str, earlier: list[str]) -> DataFrame:
    inputs = VectorAssembler(inputCols=["bag", *[f"p_{c}" for c in earlier]], outputCol="features")
    scored = model.transform(inputs.transform(rows))
    return scored.withColumn(f"p_{category}", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction")


def fit_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES) -> ToxicityChain:
    """Learn the chain from the labelled rows of ``docs``.

    Rows with a null in any category are left out, equal texts count once.
    Without usable labels the chain is empty and finds nothing toxic.
    """
    known = labels.dropna(subset=["doc_id", *categories]).select(
        "doc_id", *[F.col(c).cast("double").alias(c) for c in categories]).dropDuplicates(["doc_id"])
    share = TRAINING_ROWS / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
        docs = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").join(known, "doc_id").withColumn("same", F.xxhash64("text"))
    rows = checkpointed(_tokens(rows.dropDuplicates(["same"])))
    chain = ToxicityChain(words=_telling_words(rows, categories))
    if not chain.words:
        return chain
    # TRAINING_ROWS bounds the rows, so few tasks make the many short passes below fastest
    rows = checkpointed(_counted(rows, chain.words).withColumn("fold", F.pmod(F.col("same"), F.lit(FOLDS)))
                        .coalesce(FIT_TASKS))
    earlier: list[str] = []
    for category in categories:
        chain.models[category] = _fit(rows, category, earlier)
        if category != categories[-1]:
            parts = [_predict(rows.where(F.col("fold") == k), _fit(rows.where(F.col("fold") != k), category, earlier),
                              category, earlier) for k in range(FOLDS)]
            rows = parts[0]
            for part in parts[1:]:
                rows = rows.unionByName(part)
            rows = checkpointed(rows)
            earlier.append(category)
    return chain


def apply_chain(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """(row, p_<category>...): each row of ``docs`` as a struct, and its probabilities.

    The probabilities of an empty chain are null.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")
    if not chain.models:
        return rows.select("row", *[F.lit(None).cast("double").alias(f"p_{c}") for c in CATEGORIES])
    rows = _counted(_tokens(rows), chain.words)
    earlier: list[str] = []
    for category, model in chain.models.items():
        rows = _predict(rows, model, category, earlier)
        earlier.append(category)
    return rows.select("row", *[f"p_{c}" for c in earlier])


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents whose predicted toxicity reaches ``CUT``."""
    scored = apply_chain(docs, fit_chain(docs, labels))
    return scored.where(F.coalesce("p_toxic", F.lit(0.0)) < CUT).select("row.*")


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the probability of each label, and whether it counts as toxic."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = apply_chain(docs, fit_chain(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select("row.doc_id", "p_quality", "p_toxic",
                         (F.coalesce("p_toxic", F.lit(0.0)) >= CUT).alias("toxic"))

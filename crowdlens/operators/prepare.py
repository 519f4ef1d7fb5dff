"""Per-fold feature preparation fitted on train rows only.

Numeric features: median filling, then standardising by the train mean and
*population* deviation (1 when it is 0). Categorical features: most frequent
train value for filling, and the sorted train vocabulary for one-hot
encoding (unseen values encode as all zeros).

Fold statistics are computed for all folds in one job: rows are copied only
to the folds they train (``train_folds_of``) and aggregated per
(fold, feature). The number of such groups is folds x features, so the
exact median uses the banded distributed method.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens.functions.quantiles import exact_median
from crowdlens.operators.folds import train_folds_of
from crowdlens.operators.ranks import running_total

# Crowd columns that are filled and scaled per fold.
CROWD_SCALED = ["conf_mean", "conf_std", "time_mean", "time_std", "clicks_mean", "clicks_std"]


def _train_fold(rows: DataFrame, folds: list[int], version: str | None):
    """Fold column of the train side: copies each row to the folds it trains,
    or, for rows already laid out per fold (``version=None``), keeps the rows
    whose side is 'train'."""
    if version is None:
        return rows.filter(F.col("side") == "train"), F.col("fold")
    return rows, F.explode(train_folds_of(F.col(version), folds))


def long_train_values(rows: DataFrame, features: list[str], folds: list[int],
                      version: str | None = "SurveyVersion") -> DataFrame:
    """(fold, feature, value) for every train row of every fold."""
    rows, fold_col = _train_fold(rows, folds, version)
    stacked = rows.select(
        fold_col.alias("fold"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                            for c in features])).alias("_fv"))
    return stacked.select(F.col("fold").cast("int").alias("fold"), "_fv.feature", "_fv.value")


def fold_medians(rows: DataFrame, features: list[str], folds: list[int],
                 version: str | None = "SurveyVersion") -> DataFrame:
    """(fold, feature, median) of train rows; all-null features give no row."""
    vals = long_train_values(rows, features, folds, version)
    return exact_median(vals, ["fold", "feature"], "value", "median", few_groups=True)


def fold_scaler(rows: DataFrame, features: list[str], folds: list[int],
                version: str | None = "SurveyVersion", medians: DataFrame | None = None) -> DataFrame:
    """(fold, feature, mean, std, scale) after median filling."""
    med = medians if medians is not None else fold_medians(rows, features, folds, version)
    vals = long_train_values(rows, features, folds, version)
    filled = vals.join(F.broadcast(med), ["fold", "feature"], "inner").select(
        "fold", "feature", F.coalesce(F.col("value"), F.col("median")).alias("value"))
    agg = filled.groupBy("fold", "feature").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))
    return agg.withColumn("scale", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))


def category_counts(rows: DataFrame, features: list[str], folds: list[int],
                    version: str | None = "SurveyVersion") -> DataFrame:
    """(fold, feature, value, n) for non-null values over train rows.

    Counted per version first (map-side partial aggregation), then copied to
    the folds each version trains.
    """
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
                                for c in features])).alias("_fv")
    if version is None:
        per = (rows.filter(F.col("side") == "train").select("fold", stack)
               .select("fold", "_fv.feature", "_fv.value").filter(F.col("value").isNotNull()))
        return per.groupBy(F.col("fold").cast("int").alias("fold"), "feature", "value").agg(
            F.count(F.lit(1)).alias("n"))
    stacked = rows.select(F.col(version).alias("_ver"), stack)
    per_ver = (stacked.select("_ver", "_fv.feature", "_fv.value").filter(F.col("value").isNotNull())
               .groupBy("_ver", "feature", "value").agg(F.count(F.lit(1)).alias("n")))
    per_fold = per_ver.select("*", F.explode(train_folds_of(F.col("_ver"), folds)).alias("fold"))
    return per_fold.groupBy(F.col("fold").cast("int").alias("fold"), "feature", "value").agg(
        F.sum("n").alias("n"))


def fold_category_modes(rows: DataFrame, features: list[str], folds: list[int],
                        version: str | None = "SurveyVersion") -> DataFrame:
    """(fold, feature, mode): most frequent train value, ties to the
    smallest text, null when the feature is all null on train."""
    counts = category_counts(rows, features, folds, version)
    best = counts.groupBy("fold", "feature").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value"))).alias("_w"))
    spark = rows.sparkSession
    grid = spark.createDataFrame([(h, c) for h in folds for c in features], "fold int, feature string")
    return (grid.join(best, ["fold", "feature"], "left")
            .select("fold", "feature", F.col("_w.value").alias("mode")))


def fold_category_vocabulary(rows: DataFrame, features: list[str], folds: list[int],
                             version: str = "SurveyVersion") -> DataFrame:
    """(fold, feature, value, position): sorted distinct train values."""
    values = category_counts(rows, features, folds, version).select("fold", "feature", "value", F.lit(1).alias("one"))
    return running_total(values, ["fold", "feature"], "value", "one", "position").select(
        "fold", "feature", "value", F.col("position").cast("int").alias("position"))


def feature_kinds(df: DataFrame, candidates: list[str], max_levels: int = 10) -> DataFrame:
    """Categorical vs numeric per candidate column.

    Text columns are categorical; integer columns without nulls and with at
    most ``max_levels`` distinct values too; everything else is numeric.
    One aggregation computes every distinct count and null count.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    row_aggs = []
    for c in candidates:
        row_aggs.append(F.count_distinct(F.col(c)).alias(f"d__{c}"))
        row_aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"z__{c}"))
    stats = df.agg(*row_aggs)
    per_col = stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"d__{c}").cast("long").alias("n_distinct"),
                 F.col(f"z__{c}").cast("long").alias("n_null"),
                 F.lit(_type_class(types[c])).alias("type_class"))
        for c in candidates])).alias("s")).select("s.*")
    kind = (F.when(F.col("type_class") == "text", F.lit("categorical"))
            .when((F.col("type_class") == "integer") & (F.col("n_null") == 0)
                  & (F.col("n_distinct") <= max_levels), F.lit("categorical"))
            .otherwise(F.lit("numeric")))
    return per_col.select("column_name", "n_distinct", kind.alias("kind"))


def _type_class(dt: T.DataType) -> str:
    if isinstance(dt, T.StringType):
        return "text"
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "integer"
    return "other"

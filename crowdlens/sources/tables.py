"""Reading the survey tables and the shared response views built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlens.functions.labels import to01
from crowdlens.sources.delimited import read_delimited

# Columns every response-level job needs; checked before any row is read.
REQUIRED_RESPONSE_COLUMNS = [
    "QuestionNum", "SurveyVersion", "ByWho", "SurveyAnswer", "ActualAnswer",
    "ConfidenceLevel", "DecisionTime", "ClickCount",
]

# Algorithm score columns (the survey spells Starmie as "Starnie").
SCORE_COLUMNS = ["Santos", "Starnie", "D3L"]

QUESTION_KEY = ["SurveyVersion", "QuestionNum"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables (``<base>/<name>.parquet``)."""
    return spark.read.parquet(table_path(base, name))


def require_columns(df: DataFrame, required: list[str]) -> None:
    """Fail fast, naming the missing and the found columns."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns {missing}; found columns {df.columns}")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating column (null is the only 'missing')."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("double", "float"):
            cols.append(F.when(F.isnan(f.name), F.lit(None).cast(f.dataType))
                        .otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def distinct_responses(judgments: DataFrame) -> DataFrame:
    """One row per response_id: repeated deliveries are identical copies.

    ``dropDuplicates`` runs as a hash aggregate with a map-side partial step,
    so copies are removed before the shuffle on response_id.
    """
    return nan_to_null(judgments).dropDuplicates(["response_id"])


def load_responses(spark: SparkSession, base: str) -> DataFrame:
    """Validated, de-duplicated responses of ``<base>/judgments.parquet``."""
    judgments = read_table(spark, base, "judgments")
    require_columns(judgments, REQUIRED_RESPONSE_COLUMNS)
    return distinct_responses(judgments)


def with_labels(responses: DataFrame) -> DataFrame:
    """Add ``vote01`` and ``gold01`` (1 / 0 / null) from the free-form answers."""
    return (responses
            .withColumn("vote01", to01("SurveyAnswer"))
            .withColumn("gold01", to01("ActualAnswer")))


def labelled_responses(responses: DataFrame) -> DataFrame:
    """Responses whose gold answer maps to a label, with vote01 / gold01."""
    return with_labels(responses).filter(F.col("gold01").isNotNull())


def keyed(df: DataFrame) -> DataFrame:
    """Rows that belong to a question: version and question id both present."""
    return df.filter(F.col("SurveyVersion").isNotNull() & F.col("QuestionNum").isNotNull())


def latest_profiles(raters: DataFrame) -> DataFrame:
    """Latest profile per rater (latest profile_at; ties: larger Age, then
    larger Education, nulls last). A ranking window with a ``= 1`` filter
    lets Spark cut each rater's rows to one before the shuffle."""
    w = Window.partitionBy("ByWho").orderBy(
        F.col("profile_at").desc_nulls_last(),
        F.col("Age").desc_nulls_last(),
        F.col("Education").desc_nulls_last())
    return (raters.filter(F.col("ByWho").isNotNull())
            .withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def response_order() -> list:
    """Response order used for 'first in order' aggregates."""
    return [F.col("submitted_at"), F.col("response_id")]


# ---------------------------------------------------------------- delimited text

# Delimiters tried when a response file's separator is not given.
CANDIDATE_SEPARATORS = [",", ";", "\t", "|"]

# Column types of a delimited response file; other columns are read as text.
# Measures are read as double so "85" and "85.0" both parse.
CSV_COLUMN_TYPES = {
    "response_id": "bigint", "QuestionNum": "bigint", "SurveyVersion": "int", "ByWho": "bigint",
    "ConfidenceLevel": "double", "DecisionTime": "double", "OverallSurveyDT": "double",
    "ClickCount": "double", "FirstClick": "double", "LastClick": "double",
    "Santos": "double", "Starnie": "double", "D3L": "double",
    "submitted_at": "timestamp", "arrived_at": "timestamp",
}


def detect_separator(header_line: str) -> str:
    """The candidate delimiter that splits the header into the most fields."""
    best = max(CANDIDATE_SEPARATORS, key=lambda s: (header_line.count(s), -CANDIDATE_SEPARATORS.index(s)))
    if header_line.count(best) == 0:
        return ","
    return best


# Types of a compiled response table, whose measures are whole numbers.
RESPONSE_TYPES = CSV_COLUMN_TYPES | {
    "ConfidenceLevel": "int", "DecisionTime": "bigint", "OverallSurveyDT": "bigint",
    "ClickCount": "int", "FirstClick": "bigint", "LastClick": "bigint",
}


def read_responses_csv(spark: SparkSession, path: str, sep: str | None = None,
                       types: dict[str, str] = CSV_COLUMN_TYPES) -> DataFrame:
    """A delimited response file (or folder of them) with a header line.

    Without ``sep`` the delimiter is detected from the header line, which is
    the only row read on the driver. Known columns get their types from
    ``types`` (no inference pass over the data); unparsable values become
    null. A file is read by many tasks even if fields hold line breaks.
    """
    first = spark.read.text(path).limit(1).collect()
    if not first:
        raise ValueError(f"{path} holds no header line")
    header = first[0][0]
    return nan_to_null(read_delimited(spark, path, header, sep or detect_separator(header), types))


def import_response_file(spark: SparkSession, path: str) -> DataFrame:
    """A delivered response file as a typed table; fails if columns that every experiment needs are missing."""
    rows = read_responses_csv(spark, path, types=RESPONSE_TYPES)
    require_columns(rows, ["QuestionNum", "SurveyVersion", "SurveyAnswer", "ActualAnswer"])
    return rows


# ---------------------------------------------------------------- column roles

# Every spelling of the algorithm score columns that experiments without
# scores remove.
ALL_SCORE_SPELLINGS = ["Santos", "Starnie", "D3L", "santos", "starmie", "d3l"]

# Canonical column of each role the operators read.
ROLE_COLUMNS = {
    "qid": "QuestionNum", "version": "SurveyVersion", "gold": "ActualAnswer", "user": "ByWho",
    "vote": "SurveyAnswer", "conf": "ConfidenceLevel", "time": "DecisionTime", "clicks": "ClickCount",
}


def drop_score_columns(df: DataFrame) -> DataFrame:
    """The frame without algorithm score columns (absent ones are ignored)."""
    return df.drop(*[c for c in ALL_SCORE_SPELLINGS if c in df.columns])


def keep_present(df: DataFrame, cols: list[str]) -> list[str]:
    """The optional columns of ``cols`` that ``df`` has, in the given order."""
    present = set(df.columns)
    return [c for c in cols if c in present]


def with_roles(df: DataFrame, **roles: str) -> DataFrame:
    """Rename the caller's columns to the canonical role columns.

    ``with_roles(df, qid="item", user="worker")`` lets data with other
    column names run through every operator. Unknown roles fail; a role
    column missing from ``df`` fails with the columns found.
    """
    unknown = sorted(set(roles) - set(ROLE_COLUMNS))
    if unknown:
        raise ValueError(f"unknown roles {unknown}; roles are {sorted(ROLE_COLUMNS)}")
    require_columns(df, list(roles.values()))
    mapping = {src: ROLE_COLUMNS[role] for role, src in roles.items() if src != ROLE_COLUMNS[role]}
    clash = [c for c in mapping.values() if c in df.columns and c not in mapping]
    if clash:
        raise ValueError(f"columns {clash} already exist; drop them before mapping roles")
    return df.withColumnsRenamed(mapping)

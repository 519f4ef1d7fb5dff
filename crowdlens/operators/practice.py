"""Do raters improve or tire the more they answer?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.quantiles import exact_median
from crowdlens.operators.ranks import ROWS_PER_RANGE, running_total
from crowdlens.sources.tables import with_labels


def practice_effect(responses: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Accuracy and time by how many responses the rater had given before.

    Bands of earlier responses double in width: 0, 1, 2-3, 4-7 and so on, each named by
    its lower end. ``own_accuracy`` is what the band's accuracy would be if each rater
    did as well as on average; a higher ``accuracy`` shows practice, a lower one fatigue.
    Responses without a rater are left out. Those without a mapped gold count towards
    practice and time only, and a vote that maps to no label is wrong.
    """
    right = F.coalesce(F.col("vote01") == F.col("gold01"), F.lit(False))
    rows = with_labels(responses).where(F.col("ByWho").isNotNull()).select(
        "ByWho", "DecisionTime", F.struct("submitted_at", "response_id").alias("at"), F.lit(1).alias("one"),
        F.col("gold01").isNotNull().alias("labelled"), right.alias("right"))
    earlier = F.col("earlier")
    # the lower end is the highest binary digit
    banded = running_total(rows, ["ByWho"], "at", "one", "earlier", rows_per_range).select(
        "ByWho", "DecisionTime", "labelled", "right",
        F.when(earlier == 0, F.lit(0)).otherwise(F.expr("shiftleft(1L, length(bin(earlier)) - 1)")).alias("earlier_from"))
    each = banded.groupBy("ByWho", "earlier_from").agg(
        F.count("*").alias("n"), F.count_if("labelled").alias("labelled"), F.count_if("right").alias("right"))
    own = each.groupBy("ByWho").agg(F.try_divide(F.sum("right"), F.sum("labelled")).alias("share"))
    bands = each.join(own, "ByWho").groupBy("earlier_from").agg(
        F.sum("n").alias("n_responses"), F.count("*").alias("n_raters"),
        F.try_divide(F.sum("right"), F.sum("labelled")).alias("accuracy"),
        F.try_divide(F.sum(F.col("share") * F.col("labelled")), F.sum("labelled")).alias("own_accuracy"))
    times = exact_median(banded, ["earlier_from"], "DecisionTime", "median_time", few_groups=True)
    return bands.join(times, "earlier_from", "left")

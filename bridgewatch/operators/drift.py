"""How far live traffic has moved from the traffic the detector learned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..constants import FEATURES
from .ordered import ordered_sums

# Places that features of normal training windows are rounded to.
PLACES = 4


def _values(features: DataFrame, live: int) -> DataFrame:
    """Each finite feature value, rounded, with its feature's position."""
    columns = [F.struct(F.lit(i).alias("position"), F.round(F.col(name).cast("double"), PLACES).alias("value")) for i, name in enumerate(FEATURES)]
    return features.select(F.inline(F.array(*columns))).where(F.abs("value") < float("inf")).select(
        "position", (F.col("value") + 0.0).alias("value"), F.lit(live).cast("long").alias("live"), F.lit(1 - live).cast("long").alias("training")
    )


def feature_drift(live: DataFrame, training: DataFrame) -> DataFrame:
    """Per feature, the counts and means of live and training windows and the
    largest distance between their cumulative distributions.

    Values are first counted, and the counts are summed in the order of the
    values by many tasks, so the distance is exact and no task sorts a feature.
    Missing and infinite values are left out; a distance needs both sides.
    """
    counts = _values(live, 1).unionByName(_values(training, 0)).groupBy("position", "value").agg(
        F.sum("live").alias("live"), F.sum("training").alias("training")
    )
    totals = counts.groupBy("position").agg(
        F.sum("live").alias("live_rows"), F.sum("training").alias("training_rows"),
        F.sum(F.col("value") * F.col("live")).alias("live_sum"), F.sum(F.col("value") * F.col("training")).alias("training_sum"),
    )
    upto = ordered_sums(counts, ["position"], ["value"], live_upto=F.col("live"), training_upto=F.col("training"))
    # One row a feature.
    gap = F.abs(F.try_divide("live_upto", "live_rows") - F.try_divide("training_upto", "training_rows"))
    distances = upto.join(F.broadcast(totals), "position").groupBy("position").agg(F.max(gap).alias("distance"))
    names = live.sparkSession.createDataFrame(list(enumerate(FEATURES)), "position int, feature string")
    return names.join(totals, "position", "left").join(distances, "position", "left").select(
        "feature", "position", F.coalesce("live_rows", F.lit(0)).alias("live_rows"), F.coalesce("training_rows", F.lit(0)).alias("training_rows"),
        F.try_divide("live_sum", "live_rows").alias("live_mean"), F.try_divide("training_sum", "training_rows").alias("training_mean"), "distance",
    )

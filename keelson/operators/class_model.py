"""A per-plate vehicle class model learned from the classes a plate was recorded with.

For plate p and class c the score is ``n(p, c) + w * prior(c)``, where ``n`` counts the
plate's crossings with a known class and ``prior`` is the share of the class over all
known crossings: a Dirichlet-smoothed estimate of the plate's class. With ``w <= 1`` a
class the plate was never seen with cannot outscore one it was seen with, so only the
observed (plate, class) pairs are scored; a plate with no known class gets the most
common class. Fitting is two aggregations (plate-class counts and class priors); the
prior table has one row per class and is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.common import broadcast_if_small

PRIOR_WEIGHT = 1.0


def fit(known: DataFrame, plate: str = "vehicle_no", label: str = "vehicle_type", w: float = PRIOR_WEIGHT) -> DataFrame:
    """Model rows ``plate, predicted_type, confidence, n_known`` from crossings whose
    class is known (``known`` holds one row per crossing)."""
    if not 0 < w <= 1:
        raise ValueError("prior weight must be in (0, 1]")
    pair = known.groupBy(plate, label).agg(F.count(F.lit(1)).alias("n"))
    class_counts = known.groupBy(label).agg(F.count(F.lit(1)).alias("__c"))
    total = class_counts.agg(F.sum("__c")).first()[0] or 1
    priors = broadcast_if_small(
        class_counts.select(F.col(label).alias("__cls"), (F.col("__c") / F.lit(total)).alias("__prior"))
    )
    scored = pair.join(priors, F.col(label) == F.col("__cls")).withColumn(
        "__score", F.col("n") + F.lit(w) * F.col("__prior")
    )
    per_plate = scored.groupBy(plate).agg(
        F.sum("n").alias("n_known"),
        F.min(F.struct((-F.col("__score")).alias("s"), F.col(label).alias("t"))).alias("__tie"),
    )
    return per_plate.select(
        plate,
        F.col("__tie.t").alias("predicted_type"),
        ((-F.col("__tie.s")) / (F.col("n_known") + F.lit(w))).alias("confidence"),
        "n_known",
    )


def with_unseen_plates(
    model: DataFrame, plates: DataFrame, known: DataFrame, plate: str = "vehicle_no", label: str = "vehicle_type"
) -> DataFrame:
    """Extend ``model`` to every plate in ``plates``: a plate never recorded with a known
    class gets the most common class (ties to the smaller name), with that class's share
    of known crossings as confidence and ``n_known`` 0."""
    counts = known.groupBy(label).agg(F.count(F.lit(1)).alias("__c"))
    total = counts.agg(F.sum("__c")).first()[0] or 0
    top = counts.orderBy(F.desc("__c"), F.asc(label)).first()
    if top is None:
        return model
    unseen = plates.select(plate).where(F.col(plate).isNotNull()).distinct().join(model.select(plate), plate, "left_anti")
    filled = unseen.select(
        plate,
        F.lit(top[0]).alias("predicted_type"),
        F.lit(top[1] / total).alias("confidence"),
        F.lit(0).cast("bigint").alias("n_known"),
    )
    return model.unionByName(filled)


def predict(crossings: DataFrame, model: DataFrame, fallback: str | None, plate: str = "vehicle_no") -> DataFrame:
    """Add ``predicted_type`` to every crossing; plates unknown to the model get ``fallback``."""
    m = model.select(plate, F.col("predicted_type").alias("__pred"))
    return crossings.join(m, plate, "left").withColumn(
        "predicted_type", F.coalesce(F.col("__pred"), F.lit(fallback))
    ).drop("__pred")

"""The plate class model beats the majority class on held-out crossings."""

from pyspark.sql import functions as F

from keelson.operators import class_model
from keelson.plans import tolls


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.1"
    known = tolls._known_class_crossings(spark, tables)
    held_out = F.abs(F.hash("txn_id")) % 5 == 0
    train, test = known.where(~held_out), known.where(held_out)
    majority = train.groupBy("vehicle_type").count().orderBy(F.desc("count"), "vehicle_type").first()[0]
    model = class_model.fit(train)
    scored = class_model.predict(test, model, majority)
    n, hits, base = scored.agg(
        F.count(F.lit(1)),
        F.count_if(F.col("predicted_type") == F.col("vehicle_type")),
        F.count_if(F.col("vehicle_type") == F.lit(majority)),
    ).first()
    assert hits / n > 0.9
    assert hits / n > base / n + 0.2


def test_ties_and_unseen_plates(spark):
    rows = [("P1", "bus"), ("P1", "car"), ("P2", "truck")] + [("P3", "car")] * 3
    known = spark.createDataFrame(rows, "vehicle_no string, vehicle_type string")
    model = {r["vehicle_no"]: r for r in class_model.fit(known).collect()}
    assert model["P1"]["predicted_type"] == "car"
    assert model["P2"]["predicted_type"] == "truck" and model["P2"]["n_known"] == 1
    crossings = spark.createDataFrame([("P9",)], "vehicle_no string")
    assert class_model.predict(crossings, class_model.fit(known), "car").first()["predicted_type"] == "car"


def test_every_real_plate_gets_a_class(spark, sf001):
    from keelson.plans import tolls

    model = tolls.vehicle_class_model(spark, sf001)
    plates = tolls.crossings_dedupe(spark, sf001).where("vehicle_no IS NOT NULL AND vehicle_no <> 'UNREAD'")
    assert model.count() == plates.select("vehicle_no").distinct().count()
    assert model.select("vehicle_no").distinct().count() == model.count()
    assert model.where("predicted_type IS NULL OR confidence <= 0 OR confidence > 1").count() == 0

"""Type imputation: held-out accuracy beats the most common type."""

from __future__ import annotations

from pyspark.sql import functions as F

from brewlake.plans import impute

DATE = "snapshot_date"


def _majority(test):
    top = test.groupBy("label_text").count().orderBy(F.desc("count")).first()["count"]
    return top / test.count()


def test_model_alone_is_not_worse_than_majority(spark, sf01):
    rows = impute.labelled(spark.read.parquet(f"{sf01}/bronze_breweries.parquet"))
    train, test = rows.randomSplit([0.8, 0.2], seed=7)
    scored = impute.predict(impute.type_model(train), test.drop("label_text")).join(
        test.select("id", DATE, F.col("label_text").alias("truth")), ["id", DATE])
    accuracy = scored.select(F.avg((F.col("predicted_type") == F.col("truth")).cast("double"))).first()[0]
    assert accuracy > _majority(test)


def test_history_and_model_beat_majority_on_held_out_latest_rows(spark, sf01):
    bronze = spark.read.parquet(f"{sf01}/bronze_breweries.parquet")
    day = bronze.agg(F.max(DATE)).first()[0]
    latest = impute.labelled(bronze.where(F.col(DATE) == day))
    train, test = latest.randomSplit([0.8, 0.2], seed=11)
    targets = test.drop("label_text").withColumn("brewery_type", F.lit(None).cast("string"))
    history = bronze.where(F.col(DATE) < day)
    out = impute.fill_types(history, targets, impute.type_model(train))
    scored = out.join(test.select("id", DATE, F.col("label_text").alias("truth")), ["id", DATE])
    assert scored.count() == test.count()
    accuracy = scored.select(F.avg((F.col("predicted_type") == F.col("truth")).cast("double"))).first()[0]
    assert accuracy > _majority(test) + 0.2


def test_every_untyped_record_gets_a_documented_type(spark, odd):
    out = impute.impute_brewery_type(spark, odd)
    bronze = spark.read.parquet(f"{odd}/bronze_breweries.parquet")
    untyped = bronze.where(F.col("brewery_type").isNull() | (F.col("brewery_type") == ""))
    assert untyped.select(DATE).distinct().count() > 1
    assert out.count() == untyped.count() > 0
    assert out.where(~F.col("predicted_type").isin(*impute.DOCUMENTED_TYPES)).count() == 0

"""Predict a brewery type where the latest snapshot has none.

A brewery's type rarely changes, so the first source is the brewery's own
history: the latest documented type of the same id on an earlier snapshot
(or another row of the same day).  Records of breweries never seen with a
type get a prediction from a multinomial naive Bayes model over hashed name
tokens and the country, trained on the day's records whose type is one of
the documented types (after lower-casing and trimming the raw text).  Both
steps are Spark jobs: a per-id aggregate over the history, restricted to the
ids that need a type, and Spark ML stages for the model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF, IndexToString, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.schemas import DOCUMENTED_TYPES
from brewlake.sources import tables

DATE = "snapshot_date"
# Names hold a few thousand distinct words; 2^14 buckets keep collisions rare
# while the per-class sums naive Bayes aggregates stay small.
FEATURE_BITS = 14


def labelled(rows: DataFrame) -> DataFrame:
    """Rows whose type, lower-cased and trimmed, is documented, with that label."""
    label = F.lower(F.trim(F.col("brewery_type")))
    return rows.withColumn("label_text", label).where(F.col("label_text").isin(*DOCUMENTED_TYPES))


def unlabelled(rows: DataFrame) -> DataFrame:
    """Rows with no type: null or ''."""
    bt = F.col("brewery_type")
    return rows.where(bt.isNull() | (bt == ""))


def _features_input(rows: DataFrame) -> DataFrame:
    """Null names become ''; a missing country becomes its own category."""
    country = F.coalesce(F.when(F.col("country") != "", F.col("country")), F.lit("(none)"))
    return rows.fillna({"name": ""}).withColumn("country_key", country)


@dataclass
class TypeModel:
    """The fitted feature and naive Bayes stages, and the type of each label index."""

    pipeline: PipelineModel
    labels: list[str]


def type_model(train: DataFrame) -> TypeModel:
    """Fit the tokenise, hash, encode and naive Bayes stages on labelled rows."""
    labels = StringIndexer(inputCol="label_text", outputCol="label").fit(train)
    prepared = labels.transform(_features_input(train))
    stages = [
        RegexTokenizer(inputCol="name", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="words", outputCol="name_tf", numFeatures=1 << FEATURE_BITS),
        StringIndexer(inputCol="country_key", outputCol="country_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["country_ix"], outputCols=["country_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["name_tf", "country_vec"], outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
    ]
    return TypeModel(Pipeline(stages=stages).fit(prepared), list(labels.labels))


def predict(model: TypeModel, rows: DataFrame) -> DataFrame:
    """Rows with ``predicted_type`` and its ``confidence``."""
    scored = model.pipeline.transform(_features_input(rows))
    named = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=model.labels) \
        .transform(scored)
    return named.withColumn("confidence", F.array_max(vector_to_array("probability")))


def fill_types(history: DataFrame, targets: DataFrame, model: TypeModel | None) -> DataFrame:
    """A type for every target row: from the id's history when it has one,
    else from the model.  ``method`` tells which.  Without a model (nothing
    to train on) the remaining rows keep a null prediction."""
    ids = tables.stored(targets.where(F.col("id").isNotNull()).select("id").distinct(), "untyped-ids")
    known = (labelled(history).join(ids, "id", "left_semi")
             .groupBy("id").agg(F.max(F.struct(DATE, "label_text")).alias("k")))
    joined = targets.join(known, "id", "left")
    from_history = joined.where(F.col("k").isNotNull()).select(
        *targets.columns, F.col("k.label_text").alias("predicted_type"),
        F.lit("history").alias("method"), F.lit(None).cast("double").alias("confidence"))
    rest = joined.where(F.col("k").isNull()).drop("k")
    if model is None:
        unknown = rest.select(*targets.columns, F.lit(None).cast("string").alias("predicted_type"),
                              F.lit(None).cast("string").alias("method"),
                              F.lit(None).cast("double").alias("confidence"))
        return from_history.unionByName(unknown)
    from_model = predict(model, rest).select(
        *targets.columns, "predicted_type", F.lit("model").alias("method"), "confidence")
    return from_history.unionByName(from_model)


def impute_brewery_type(spark: SparkSession, folder: str) -> DataFrame:
    """A predicted type for every record of any snapshot that has none.

    The model learns from each brewery's newest typed record, so a brewery
    present on many days weighs no more than others.
    """
    bronze = tables.bronze(spark, folder)
    typed = labelled(bronze)
    newest = F.max_by(F.struct(*typed.columns), DATE).alias("r")
    train = typed.groupBy("id").agg(newest).select("r.*")
    # A model needs at least two types to tell apart.
    model = type_model(train) if train.select("label_text").distinct().limit(2).count() == 2 else None
    out = fill_types(bronze, unlabelled(bronze), model)
    return out.select(DATE, "id", "name", "country", "brewery_type", "predicted_type", "method",
                      "confidence")

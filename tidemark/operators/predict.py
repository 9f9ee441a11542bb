"""Filling blank management categories: a multinomial naive Bayes model learned from the regulations
that have a category, on hashed tokens of their type, value and note text (Spark MLlib)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import written

ID = "regulation_id"
FEATURE_BITS = 18


def rule_tokens(df: DataFrame) -> DataFrame:
    """Adds `tokens`: the whole type, each word of the type, and the words of the value and notes,
    each tagged with where it came from."""
    def words(c: str, tag: str):
        parts = F.split(F.lower(F.coalesce(F.col(c), F.lit(""))), r"[^\p{L}\p{Nd}]+")
        return F.transform(F.filter(parts, lambda w: w != ""), lambda w: F.concat(F.lit(tag), w))
    whole_type = F.array(F.concat(F.lit("type="), F.coalesce(F.col("management_type"), F.lit("?"))))
    return df.withColumn("tokens", F.concat(whole_type, words("management_type", "t:"), words("value", "v:"),
                                            words("notes", "n:")))


def _examples(history: DataFrame) -> DataFrame:
    """One example per regulation version: its category and the text the model reads."""
    return history.where(F.col(ID).isNotNull()).select(
        ID, "fmp", "management_type", "value", "notes", "management_category").distinct()


def fit_category_model(labelled: DataFrame, smoothing: float = 0.5) -> PipelineModel:
    """Learns categories from rows with one; training is one aggregation pass over the rows."""
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="management_category", outputCol="label", handleInvalid="skip"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << FEATURE_BITS),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ])
    return pipeline.fit(rule_tokens(labelled))


def _scorer(model: PipelineModel) -> PipelineModel:
    """The fitted feature and classifier stages, without the label indexer, for unlabelled rows."""
    return PipelineModel(model.stages[1:])


def predict_missing_category(history: DataFrame) -> DataFrame:
    """Each regulation without a category, with the predicted category and the model's confidence.

    The examples are written first: training reads them several times.
    """
    examples = written(_examples(history), "examples")
    labelled = examples.where(F.col("management_category").isNotNull())
    blank = examples.where(F.col("management_category").isNull()).drop("management_category")
    model = fit_category_model(labelled)
    labels = model.stages[0].labels
    scored = _scorer(model).transform(rule_tokens(blank))
    named = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels).transform(scored)
    return named.select(ID, "fmp", "management_type", "value", "predicted_category",
                        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"))


def held_out_accuracy(history: DataFrame, test_share: float = 0.2) -> float:
    """Accuracy on labelled regulations held out of training, split by a hash of the id."""
    labelled = _examples(history).where(F.col("management_category").isNotNull())
    held = F.pmod(F.xxhash64(ID), F.lit(1000)) < int(test_share * 1000)
    model = fit_category_model(labelled.where(~held))
    scored = _scorer(model).transform(rule_tokens(labelled.where(held)))
    names = IndexToString(inputCol="prediction", outputCol="predicted_category",
                          labels=model.stages[0].labels).transform(scored)
    row = names.agg(F.avg((F.col("predicted_category") == F.col("management_category")).cast("double"))).first()
    return float(row[0] or 0.0)

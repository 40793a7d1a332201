"""Product category classification from description text."""

from datetime import datetime

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.algorithms.joins import union_all
from aislewise.functions.text import tokens
from aislewise.schemas import CATEGORIES

_HASH_BUCKETS = 1 << 14


def is_labeled(cutoff: datetime) -> Column:
    """Return whether a product is eligible for training: created by ``cutoff`` with a valid category."""
    return F.coalesce(
        F.col("category").isin(*CATEGORIES) & (F.col("created_at") <= cutoff),
        F.lit(False),
    )


def fit_categories(labeled: DataFrame) -> NaiveBayesModel | None:
    """Fit a naive Bayes classifier on description tokens. Return ``None`` if the input is empty."""
    if labeled.isEmpty():
        return None
    label = F.array_position(F.lit(list(CATEGORIES)), F.col("category")) - 1
    examples = labeled.select(
        "description", label.alias("label"), F.lit(1.0).alias("weight")
    )
    # NaiveBayes only indexes labels seen in training, so add one row with negligible weight for each label.
    placeholders = labeled.sparkSession.range(
        0, len(CATEGORIES), numPartitions=1
    ).select(F.col("id").alias("label"), F.lit(1e-9).alias("weight"))
    return NaiveBayes(weightCol="weight", smoothing=0.01).fit(
        _with_features(union_all([examples, placeholders]))
    )


def predict_categories(model: NaiveBayesModel | None, products: DataFrame) -> DataFrame:
    """Add ``predicted_category`` based only on the description; null if there is no model."""
    if model is None:
        return products.withColumn("predicted_category", F.lit(None).cast("string"))
    predicted = F.lit(list(CATEGORIES))[F.col("prediction").cast("int")]
    return model.transform(_with_features(products)).select(
        *products.columns, predicted.alias("predicted_category")
    )


def _with_features(products: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_HASH_BUCKETS, binary=True
    )
    return hashing_tf.transform(
        products.withColumn("words", tokens(F.coalesce("description", F.lit(""))))
    )

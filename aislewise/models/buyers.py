"""Churn and spend prediction for each buyer.

Both models train on the period ending at the cutoff: features are computed as of one horizon earlier, and
labels come from the purchases that followed. Predictions use features as of the cutoff, which prevents
leakage of future data. Features come from purchases only, because clickstream retention is too short to
compute them consistently at both points in time.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.clock import days_before
from aislewise.functions.aggregates import sum_or_zero
from aislewise.functions.times import DAY_SECONDS, seconds_between
from aislewise.operators.events import filled
from aislewise.operators.spending import deduplicate_purchases

HORIZON_DAYS = 30

# Past checkouts and spend are decayed with each half-life to separate long-term behavior from recent spikes.
_HALF_LIVES_DAYS = (10, 40)


def customer_checkouts(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the total ``amount`` per customer and purchase timestamp, for customers with a profile."""
    valid_purchases = filled(purchases, "customer_id", "purchase_date")
    return (
        deduplicate_purchases(
            valid_purchases, "customer_id", "purchase_date", "total_amount"
        )
        .groupBy("customer_id", "purchase_date")
        .agg(sum_or_zero("total_amount").alias("amount"))
        .join(profiles, "customer_id", "semi")
    )


def build_buyer_history(checkouts: DataFrame, cutoff: datetime) -> DataFrame:
    """Build features as of ``cutoff`` and next-horizon labels for each customer who had purchased by then."""
    age_days = seconds_between("purchase_date", F.lit(cutoff)) / DAY_SECONDS
    past_age_days = F.when(age_days >= 0, age_days)
    decayed_sums = []
    for days in _HALF_LIVES_DAYS:
        decay = F.pow(0.5, past_age_days / days)
        decayed_sums += [
            F.sum(decay).alias(f"checkouts_{days}"),
            F.sum(decay * _clip_at_zero("amount")).alias(f"spend_{days}"),
        ]
    history = (
        checkouts.filter(F.col("purchase_date") <= days_before(cutoff, -HORIZON_DAYS))
        .groupBy("customer_id")
        .agg(
            F.min(past_age_days).alias("idle_days"),
            *decayed_sums,
            sum_or_zero(F.when(past_age_days < HORIZON_DAYS, F.col("amount"))).alias(
                "previous_spend"
            ),
            sum_or_zero(F.when(age_days < 0, F.col("amount"))).alias("actual_spend"),
            (F.count_if(age_days < 0) == 0).alias("churned"),
        )
    )
    return filled(history, "idle_days")


def build_training_history(checkouts: DataFrame, cutoff: datetime) -> DataFrame:
    """Build the latest buyer history whose labels are fully observed at ``cutoff``."""
    return build_buyer_history(checkouts, days_before(cutoff, HORIZON_DAYS))


def fit_churn(history: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression for ``churned``. Return ``None`` unless both classes are present."""
    if not _has_variance(history, F.col("churned")):
        return None
    examples = history.select(
        _as_vector(_churn_features()), F.col("churned").cast("double").alias("label")
    )
    return LogisticRegression(regParam=1e-3, tol=1e-4).fit(examples)


def predict_churn(
    model: LogisticRegressionModel | None, history: DataFrame
) -> DataFrame:
    """Add ``churn_probability``, falling back to an uninformative 0.5 if there is no model."""
    if model is None:
        return history.withColumn("churn_probability", F.lit(0.5))
    return history.withColumn(
        "churn_probability", 1 / (1 + F.exp(-_linear_score(model, _churn_features())))
    )


def _churn_features() -> list[Column]:
    return [
        F.log1p("idle_days"),
        F.sqrt("idle_days"),
        *(F.log1p(f"checkouts_{days}") for days in _HALF_LIVES_DAYS),
    ]


def fit_spend(history: DataFrame) -> LinearRegressionModel | None:
    """Fit a weighted linear regression for next-horizon spend. Return ``None`` if the label has no variance.

    Spend variability is proportional to its level, so frequent buyers are downweighted. This also prevents
    a high-volume shared account from dominating the fit.
    """
    label = _clip_at_zero("actual_spend")
    if not _has_variance(history, label):
        return None
    weight = 1 / F.pow(1 + F.col(f"checkouts_{_HALF_LIVES_DAYS[-1]}"), 2)
    examples = history.select(
        _as_vector(_spend_features()), label.alias("label"), weight.alias("weight")
    )
    return LinearRegression(weightCol="weight", regParam=1.0, solver="normal").fit(
        examples
    )


def predict_spend(model: LinearRegressionModel | None, history: DataFrame) -> DataFrame:
    """Add ``predicted_spend``, falling back to the previous horizon's spend if there is no model."""
    if model is None:
        return history.withColumn("predicted_spend", _clip_at_zero("previous_spend"))
    return history.withColumn(
        "predicted_spend", _clip_at_zero(_linear_score(model, _spend_features()))
    )


def _spend_features() -> list[Column]:
    return [
        F.col(f"{metric}_{days}")
        for days in _HALF_LIVES_DAYS
        for metric in ("checkouts", "spend")
    ]


def _as_vector(features: list[Column]) -> Column:
    return array_to_vector(F.array(*features)).alias("features")


def _linear_score(
    model: LogisticRegressionModel | LinearRegressionModel, features: list[Column]
) -> Column:
    """Build the linear predictor as a column expression, which supports codegen and avoids serializing the model."""
    weights = model.coefficients.toArray().tolist()
    return sum(
        (weight * feature for weight, feature in zip(weights, features, strict=True)),
        F.lit(model.intercept),
    )


def _clip_at_zero(column: Column | str) -> Column:
    return F.greatest(column, F.lit(0.0))


def _has_variance(history: DataFrame, label: Column) -> bool:
    return bool(history.agg(F.max(label) > F.min(label)).first()[0])

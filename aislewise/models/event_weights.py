"""Learn a purchase-intent weight for each event type from subsequent purchases."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.clock import days_before
from aislewise.functions.aggregates import sum_or_zero
from aislewise.functions.scoring import DEFAULT_SCORING
from aislewise.operators.events import (
    filled,
    filter_identified,
    recent_events,
    with_product_category,
)
from aislewise.operators.spending import enrich_purchases
from aislewise.schemas import EVENT_TYPES
from aislewise.sources.scratch import materialize


def build_browsing_examples(
    events: DataFrame,
    products: DataFrame,
    purchases: DataFrame,
    cutoff: datetime,
    days: int = 7,
) -> DataFrame:
    """Build one training example per customer and category browsed in the ``days`` up to ``cutoff``.

    There is one feature per event type: ``log1p`` of its time-decayed count. ``label`` is 1 if the
    customer purchased from the category in the ``days`` after ``cutoff``.
    """
    browsed = filter_identified(recent_events(events, cutoff, days)).filter(
        F.col("event_time") <= cutoff
    )
    decay = DEFAULT_SCORING.decay("event_time", F.lit(cutoff))
    features = (
        filled(with_product_category(browsed, products), "category")
        .groupBy("customer_id", "category")
        .agg(
            *(
                F.log1p(
                    sum_or_zero(F.when(F.col("event_type") == event_type, decay))
                ).alias(event_type)
                for event_type in EVENT_TYPES
            )
        )
    )
    in_label_window = (F.col("purchase_date") > cutoff) & (
        F.col("purchase_date") <= days_before(cutoff, -days)
    )
    positive_labels = (
        enrich_purchases(purchases.filter(in_label_window), products)
        .select("customer_id", "category", F.lit(1.0).alias("label"))
        .distinct()
    )
    return features.join(positive_labels, ["customer_id", "category"], "left").fillna(
        {"label": 0.0}
    )


def fit_event_weights(examples: DataFrame, l2_penalty: float = 0.0005) -> DataFrame:
    """Fit an L2-regularized logistic regression and return its coefficients, one row per term.

    ``l2_penalty`` multiplies the sum of squared coefficients. Coefficients are null unless both classes are present.
    """
    examples = materialize(examples.select(*EVENT_TYPES, "label"))
    num_examples, num_positives = examples.agg(
        F.count("*"), sum_or_zero("label")
    ).first()
    terms = [*EVENT_TYPES, "intercept"]
    coefficients = [None] * len(terms)
    if 0 < num_positives < num_examples:
        # Spark halves the L2 penalty and, by default, applies it to standardized features.
        regression = LogisticRegression(
            regParam=2 * l2_penalty, standardization=False, tol=1e-9, maxIter=200
        )
        model = regression.fit(
            examples.withColumn("features", array_to_vector(F.array(*EVENT_TYPES)))
        )
        coefficients = [*model.coefficients.toArray().tolist(), model.intercept]
    rows = (
        F.struct(
            F.lit(term).alias("term"),
            F.lit(coefficient).cast("double").alias("coefficient"),
        )
        for term, coefficient in zip(terms, coefficients)
    )
    return examples.agg(F.count("*").alias("examples")).select(
        F.inline(F.array(*rows)), "examples"
    )

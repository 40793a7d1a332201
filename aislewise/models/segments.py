"""Category share features for clustering customers into marketing segments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.events import filter_identified
from aislewise.schemas import CATEGORIES

# Order of the categories in the share vector.
MIX_CATEGORIES = tuple(sorted(CATEGORIES))


def compute_category_shares(events: DataFrame) -> DataFrame:
    """Compute each customer's ``event_count``, ``top_category`` and ``vector`` of event shares by category."""
    counts = F.array(
        *(F.count_if(F.col("category") == category) for category in MIX_CATEGORIES)
    )
    top_position = F.array_position("counts", F.array_max("counts")).cast("int")
    return (
        filter_identified(events)
        .filter(F.col("category").isin(*MIX_CATEGORIES))
        .groupBy("customer_id")
        .agg(F.count("*").alias("event_count"), counts.alias("counts"))
        .select(
            "customer_id",
            "event_count",
            F.element_at(F.lit(list(MIX_CATEGORIES)), top_position).alias(
                "top_category"
            ),
            F.transform("counts", lambda count: count / F.col("event_count")).alias(
                "vector"
            ),
        )
    )

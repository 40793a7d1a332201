"""Point-in-time customer interests for session starts and backtests."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.algorithms.joins import lookup, union_all
from aislewise.algorithms.running import with_running_aggregate
from aislewise.functions.aggregates import sum_or_zero
from aislewise.functions.scoring import DEFAULT_SCORING, ScoringConfig
from aislewise.functions.times import (
    HOUR_SECONDS,
    period_number,
    utc_date,
    utc_midnight,
)
from aislewise.operators.events import filled, filter_identified, with_product_category
from aislewise.operators.intent import INTEREST_DAYS, TOP_INTERESTS, rank_interests
from aislewise.session import run_concurrently
from aislewise.sources.scratch import materialize

# Scores that differ by more than this tolerance cannot tie when ranked.
_TIE_MARGIN = 1e-6


def compute_session_start_interests(
    events: DataFrame,
    products: DataFrame,
    days: int = INTEREST_DAYS,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Return each customer's top categories as of the start of each of their sessions.

    Avoids joining sessions to individual events. Decay is exponential, so scores can be summed as of
    midnight and the total decayed afterwards. A session's score is then the total from previous days
    plus a running sum over the current day.
    """
    customer_day_keys = ["customer_id", "day"]
    midnight = utc_midnight("day")
    dated_events = filled(events, "customer_id", "event_time").withColumn(
        "day", utc_date("event_time")
    )
    session_starts = materialize(
        filled(dated_events, "session_id")
        .groupBy("session_id", "customer_id")
        .agg(F.min("event_time").alias("event_time"), F.min("day").alias("day"))
    )
    session_days = session_starts.groupBy(customer_day_keys).agg(
        F.max("event_time").alias("last_start")
    )
    start_of_day_scores = _prune_candidate_categories(
        _compute_start_of_day_scores(
            with_product_category(dated_events, products), session_days, days, scoring
        )
    )

    # Most events occur after the day's last session start and only contribute through the daily total.
    events_before_last_start = lookup(
        dated_events, session_days, customer_day_keys, "inner"
    ).filter(F.col("event_time") < F.col("last_start"))
    intraday_scores = (
        with_product_category(events_before_last_start, products)
        .groupBy(*customer_day_keys, "category", "event_time")
        .agg(F.sum(scoring.score(midnight)).alias("score"))
    )
    start_of_day_scores, intraday_scores = run_concurrently(
        events.sparkSession,
        partial(materialize, start_of_day_scores),
        partial(materialize, intraday_scores),
    )

    session_candidates = lookup(
        session_starts, start_of_day_scores, customer_day_keys, "inner"
    )
    is_session_start = F.col("session_id").isNotNull()
    running_scores = with_running_aggregate(
        union_all([session_candidates, intraday_scores]),
        "today",
        F.sum,
        "score",
        groups=["customer_id", "category", "day"],
        slices=period_number("event_time", HOUR_SECONDS),
        order=["event_time", ~is_session_start],
    )
    total_score = F.coalesce(F.col("carried") + F.col("today"), "carried", "today")
    intent_scores = running_scores.filter(
        is_session_start & total_score.isNotNull()
    ).withColumn("intent_score", total_score * scoring.decay(midnight, "event_time"))
    return rank_interests(intent_scores, ["session_id", "customer_id"]).select(
        "session_id",
        "customer_id",
        "rank",
        F.col("event_time").alias("started_at"),
        "category",
        "intent_score",
    )


def _compute_start_of_day_scores(
    events: DataFrame, session_days: DataFrame, days: int, scoring: ScoringConfig
) -> DataFrame:
    """Compute each category's start-of-day score (``carried``) for every day a customer starts a session.

    ``gained`` is the score added during that day. ``carried`` is null for a category first browsed that day.
    """
    score = scoring.score(utc_midnight("day"))
    daily_scores = events.groupBy(
        "customer_id", "category", F.col("day").alias("past_day")
    ).agg(
        F.sum(score).alias("whole_day"),
        F.sum(F.when(F.col("event_time") > utc_midnight("day"), score)).alias(
            "after_midnight"
        ),
    )

    # Bin dates for the range join. Bins are as long as the lookback window, so it spans at most two adjacent bins.
    def date_bin(date_column: str) -> Column:
        return F.floor(F.unix_date(date_column) / (days + 1))

    age_days = F.datediff("day", "past_day")
    score_in_window = F.when(age_days == days, F.col("after_midnight")).when(
        age_days > 0, F.col("whole_day")
    )
    return (
        session_days.withColumn(
            "period", F.explode(F.array(date_bin("day") - 1, date_bin("day")))
        )
        .join(
            daily_scores.withColumn("period", date_bin("past_day")),
            ["customer_id", "period"],
        )
        .filter(age_days.between(0, days))
        .groupBy("customer_id", "day", "category")
        .agg(
            F.sum(
                score_in_window
                * scoring.decay(utc_midnight("past_day"), utc_midnight("day"))
            ).alias("carried"),
            sum_or_zero(F.when(age_days == 0, F.col("whole_day"))).alias("gained"),
        )
    )


def _prune_candidate_categories(start_of_day_scores: DataFrame) -> DataFrame:
    """Drop categories whose score stays below the start-of-day top-k threshold even with the full day's gains."""
    rank_window = Window.partitionBy("customer_id", "day").orderBy(F.desc("carried"))
    threshold = F.nth_value("carried", TOP_INTERESTS).over(rank_window)
    upper_bound = F.coalesce("carried", F.lit(0.0)) + F.col("gained") + _TIE_MARGIN
    with_threshold = start_of_day_scores.withColumn(
        "to_beat", F.coalesce(threshold, F.lit(0.0))
    )
    return with_threshold.filter(upper_bound >= F.col("to_beat")).drop(
        "to_beat", "gained"
    )


def backtest_interests(
    events: DataFrame,
    products: DataFrame,
    purchases: DataFrame,
    first_date: date,
    last_date: date,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Count the purchases per date whose category was predicted by the buyer's interests.

    Interests are recomputed as of midnight on each date, using only the events that had landed by then.
    """
    first_day = F.lit(first_date)
    last_day = F.lit(last_date)
    in_period = (F.col("purchase_date") >= utc_midnight(first_day)) & (
        F.col("purchase_date") < utc_midnight(last_day + 1)
    )
    period_purchases = (
        filter_identified(purchases.filter(in_period))
        .select(
            "transaction_id",
            "customer_id",
            "product_id",
            utc_date("purchase_date").alias("test_date"),
        )
        .distinct()
    )
    purchase_counts = (
        lookup(
            period_purchases,
            filled(products, "category").select("product_id", "category"),
            "product_id",
            "inner",
        )
        .groupBy("customer_id", "test_date", "category")
        .agg(F.count("*").alias("purchases"))
    )

    customer_day_keys = ["customer_id", "test_date"]
    intent_scores = (
        _compute_scores_per_test_date(events, products, first_date, last_date, scoring)
        .join(purchase_counts, customer_day_keys, "semi")
        .groupBy(*customer_day_keys, "category")
        .agg(F.sum("intent_score").alias("intent_score"))
    )
    predictions = (
        rank_interests(intent_scores, customer_day_keys)
        .groupBy(*customer_day_keys)
        .agg(
            F.min_by("category", "rank").alias("strongest"),
            F.collect_list("category").alias("interests"),
        )
    )

    metric_conditions = {
        "purchases": F.lit(True),
        "with_interests": F.col("interests").isNotNull(),
        "top1_hits": F.col("category") == F.col("strongest"),
        "top3_hits": F.array_contains("interests", F.col("category")),
    }
    date_spine = events.sparkSession.range(
        0, (last_date - first_date).days + 1, numPartitions=1
    ).select(F.date_add(first_day, F.col("id").cast("int")).alias("test_date"))
    return (
        union_all(
            [purchase_counts.join(predictions, customer_day_keys, "left"), date_spine]
        )
        .groupBy("test_date")
        .agg(
            *(
                sum_or_zero(F.when(condition, F.col("purchases"))).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )


def _compute_scores_per_test_date(
    events: DataFrame,
    products: DataFrame,
    first_date: date,
    last_date: date,
    scoring: ScoringConfig,
) -> DataFrame:
    """Compute partial intent scores per test date, pre-aggregating events with the same date range before exploding."""
    first_day = F.lit(first_date)
    last_day = F.lit(last_date)
    eligible_events = filter_identified(events).filter(
        (F.col("event_time") > utc_midnight(first_day - INTEREST_DAYS))
        & (F.col("event_time") < utc_midnight(last_day))
        & (F.col("landed_at") < utc_midnight(last_day))
    )
    # An event at exactly midnight expires from the lookback window with the previous day's events.
    window_day = utc_date(F.timestamp_micros(F.unix_micros("event_time") - 1))
    return (
        with_product_category(eligible_events, products)
        .withColumn(
            "enters",
            F.greatest(utc_date(F.greatest("event_time", "landed_at")) + 1, first_day),
        )
        .withColumn(
            "stays", F.datediff(F.least(window_day + INTEREST_DAYS, last_day), "enters")
        )
        .filter(F.col("stays") >= 0)
        .groupBy("customer_id", "category", "enters", "stays")
        .agg(F.sum(scoring.score(utc_midnight("enters"))).alias("score"))
        .withColumn("later", F.explode(F.sequence(F.lit(0), "stays")))
        .withColumn("test_date", F.date_add("enters", "later"))
        .withColumn(
            "intent_score",
            F.col("score")
            * scoring.decay(utc_midnight("enters"), utc_midnight("test_date")),
        )
    )

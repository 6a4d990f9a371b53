"""Predict which existing customers will have no app activity in the next four weeks."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, log1p, try_divide, when

from furrowlake.functions.times import utc_date
from furrowlake.models.classifier import score_probability
from furrowlake.session import checkpoint_dataframe
from furrowlake.silver.events import CLEAN_EVENTS_SQL, read_exported_events

CUTOFF_DAY = date(2026, 3, 23)
HORIZON_DAYS = 28

_RECENT_PERIODS = (14, 28, 56)
_FEATURES = (
    "idle_days",
    "known_days",
    "active_days",
    "missed_days",
    *(f"active_{days}" for days in _RECENT_PERIODS),
)


def build_churn_dataset(daily_activity: DataFrame, cutoff: date) -> DataFrame:
    """Build pre-cutoff features and a post-cutoff ``churned`` label for each customer seen before ``cutoff``."""
    days_before_cutoff = datediff(lit(cutoff), "day")
    is_before_cutoff = days_before_cutoff > 0
    customers = daily_activity.groupBy("customer_id").agg(
        F.max(when(is_before_cutoff, col("last_event_ts"))).alias("last_event_ts"),
        (count_if(~is_before_cutoff & (days_before_cutoff > -HORIZON_DAYS)) == 0).alias(
            "churned"
        ),
        F.min(when(is_before_cutoff, days_before_cutoff)).alias("idle_days"),
        F.max(days_before_cutoff).alias("known_days"),
        count_if(is_before_cutoff).alias("active_days"),
        *(
            count_if(is_before_cutoff & (days_before_cutoff <= days)).alias(
                f"active_{days}"
            )
            for days in _RECENT_PERIODS
        ),
    )
    # Expected number of active days during the idle period, given the customer's historical activity rate.
    activity_rate = try_divide(
        col("active_days") - 1, col("known_days") - col("idle_days") + 7
    )
    missed_days = col("idle_days") * activity_rate
    return (
        customers.filter("active_days > 0")
        .withColumn("missed_days", missed_days)
        .withColumns({name: log1p(name) for name in _FEATURES})
        .withColumn("is_guest", col("customer_id").startswith("G"))
    )


def score_customers(events: DataFrame, cutoff: date) -> DataFrame:
    """Score churn risk for customers seen before the start of the UTC day ``cutoff``.

    The training set uses a cutoff one horizon earlier, so all its labels are fully observed by ``cutoff``.
    """
    events_by_day = events.groupBy("customer_id", utc_date("event_ts").alias("day"))
    daily_activity = checkpoint_dataframe(
        events_by_day.agg(F.max("event_ts").alias("last_event_ts"))
    )
    train_df = checkpoint_dataframe(
        build_churn_dataset(daily_activity, cutoff - timedelta(days=HORIZON_DAYS))
    )
    scored = score_probability(
        train_df,
        build_churn_dataset(daily_activity, cutoff),
        "churned",
        _FEATURES,
        ["is_guest"],
    )
    return scored.select("customer_id", "last_event_ts", "churned", "score")


def customer_churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Predict which customers will be inactive for four weeks after the cutoff, and include the actual outcomes."""
    return score_customers(read_exported_events(spark, data_dir), cutoff)


CHURN_OUTCOMES_SQL = f"""
SELECT customer_id, max(event_ts) FILTER (event_ts < '2026-03-23') AS last_event_ts,
       NOT bool_or(event_ts >= '2026-03-23' AND event_ts < '2026-04-20') AS churned
FROM ({CLEAN_EVENTS_SQL}) GROUP BY customer_id HAVING last_event_ts IS NOT NULL
"""

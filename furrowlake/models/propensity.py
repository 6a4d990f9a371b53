"""Estimate each session's purchase probability at session start."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, log, log1p, struct, weekday

from furrowlake.functions.columns import nulls_last
from furrowlake.functions.times import utc_date
from furrowlake.models.classifier import score_probability
from furrowlake.operators.joins import trailing_sums
from furrowlake.session import checkpoint_dataframe
from furrowlake.silver.events import CLEAN_EVENTS_SQL, read_exported_events

TRAINING_CUTOFF = datetime(2026, 3, 9, tzinfo=UTC)

_COUNTED_EVENTS = ("session_start", "add_to_cart", "checkout", "purchase")


def score_sessions(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on events before ``cutoff`` and score each session that starts at or after it.

    Features come from the session's first event and the customer's history strictly before that event.
    """
    is_purchase = col("event_type").eqNullSafe("purchase")
    first_event = F.min(struct("event_ts", "customer_id", *nulls_last("channel")))
    sessions = (
        events.dropna(subset=["session_id"])
        .groupBy("session_id")
        .agg(
            first_event["event_ts"].alias("started_at"),
            first_event["customer_id"].alias("customer_id"),
            first_event["channel"].alias("channel"),
            bool_or(is_purchase).alias("purchased"),
            bool_or(is_purchase & (col("event_ts") < cutoff)).alias(
                "purchased_before_cutoff"
            ),
        )
    )
    sessions_with_history = trailing_sums(
        checkpoint_dataframe(sessions),
        events.filter(col("event_type").isin(*_COUNTED_EVENTS)),
        ["customer_id"],
        at="started_at",
        point_time="event_ts",
        amounts={
            name: (col("event_type") == name).cast("int") for name in _COUNTED_EVENTS
        },
    )
    # Log-transform the counts so a linear model can represent their ratios, such as purchases per session.
    numeric_features = {name: log1p(name) for name in _COUNTED_EVENTS}
    numeric_features["purchase_rate"] = log(
        (col("purchase") + 0.5) / (col("session_start") + 3)
    )
    categorical_features = {
        "channel": col("channel"),
        "weekday": weekday(utc_date("started_at")),
        "is_guest": col("customer_id").startswith("G"),
    }
    features_df = checkpoint_dataframe(
        sessions_with_history.withColumns({**numeric_features, **categorical_features})
    )
    train_df = features_df.filter(col("started_at") < cutoff)
    scoring_df = features_df.filter(col("started_at") >= cutoff)
    scored = score_probability(
        train_df,
        scoring_df,
        "purchased_before_cutoff",
        list(numeric_features),
        list(categorical_features),
    )
    return scored.select("session_id", "started_at", "purchased", "score")


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict purchase probability at session start from the cutoff onwards, and include the actual outcomes."""
    return score_sessions(read_exported_events(spark, data_dir), cutoff)


SESSION_OUTCOMES_SQL = f"""
SELECT session_id, min(event_ts) AS started_at, count(*) FILTER (event_type = 'purchase') > 0 AS purchased
FROM ({CLEAN_EVENTS_SQL}) WHERE session_id IS NOT NULL GROUP BY session_id HAVING started_at >= '2026-03-09'
"""

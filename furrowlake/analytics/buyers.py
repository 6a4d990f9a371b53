"""Buyer analytics: weekly cohort retention and recency, frequency and monetary (RFM) scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, unix_micros, when

from furrowlake.functions.times import utc_period
from furrowlake.gold.customers import compute_order_metrics
from furrowlake.operators.joins import lookup_join
from furrowlake.operators.ranks import compute_value_ranks
from furrowlake.session import checkpoint_dataframe
from furrowlake.silver.orders import (
    CURRENT_ORDERS_SQL,
    ORDER_LOG,
    PLACEMENTS_SQL,
    read_exported_changes,
    get_order_placements,
)

MAX_RFM_SCORE = 5


def compute_retention_by_cohort(orders: DataFrame) -> DataFrame:
    """Compute the share of each weekly cohort of first-time buyers that places an order N weeks later."""
    # From here on each customer or cohort has at most one row per calendar week, so window partitions stay small.
    customer_weeks = (
        orders.select("customer_id", utc_period("placed_at", "week").alias("week"))
        .dropna()
        .distinct()
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    return (
        customer_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_week", weeks_later)
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def compute_rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each customer with current orders from 1 to ``MAX_RFM_SCORE`` by exact percentile rank on each measure."""
    base_columns = ("customer_id", "last_order_ts", "total_orders", "total_spent_eur")
    measures = {
        "recency_score": unix_micros("last_order_ts"),
        "frequency_score": col("total_orders"),
        "spend_score": col("total_spent_eur"),
    }
    customers = checkpoint_dataframe(
        compute_order_metrics(orders.dropna(subset=["customer_id"])).select(
            *base_columns
        )
    )
    unpivoted = customers.withColumns(measures).unpivot(
        list(base_columns), list(measures), "measure", "value"
    )
    score = expr(f"CAST(1 + {MAX_RFM_SCORE} * lower DIV total AS INT)")
    return (
        lookup_join(
            unpivoted,
            compute_value_ranks(unpivoted, ["measure"], "value"),
            ["measure", "value"],
        )
        .groupBy(*base_columns)
        .agg(
            *(
                F.max(when(col("measure") == name, score)).alias(name)
                for name in measures
            )
        )
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention from the exported orders, including deleted ones."""
    return compute_retention_by_cohort(
        get_order_placements(read_exported_changes(spark, data_dir))
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend, relative to all other buyers."""
    return compute_rfm_scores(ORDER_LOG.current(read_exported_changes(spark, data_dir)))


RETENTION_BY_COHORT_SQL = f"""
WITH weeks AS (
    SELECT customer_id, date_trunc('week', placed_at)::DATE AS week,
           min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM ({PLACEMENTS_SQL}) WHERE customer_id IS NOT NULL
), sizes AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM weeks GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM weeks JOIN sizes USING (cohort_week) GROUP BY cohort_week, weeks_later, cohort_size
"""
RFM_SCORES_SQL = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_order_ts) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spent_eur) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM (SELECT customer_id, max(op_ts) AS last_order_ts, count(*) AS total_orders,
             sum(order_total_eur)::DECIMAL(22, 2) AS total_spent_eur
      FROM ({CURRENT_ORDERS_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id)
"""

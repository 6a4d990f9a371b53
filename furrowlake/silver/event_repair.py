"""Event recovery: replay quarantined events and promote rescued bronze fields to columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    regexp_replace,
    struct,
    timestamp_millis,
    when,
)
from pyspark.sql.types import BooleanType

from furrowlake.bronze.backfill import attach_exports
from furrowlake.functions.columns import with_column_evaluated_once
from furrowlake.functions.json_objects import STRICT_JSON, JsonField, JsonFields
from furrowlake.functions.times import instant_sql, parse_instant
from furrowlake.operators.joins import lookup_join
from furrowlake.operators.quality import passes_all, filter_invalid_rows
from furrowlake.session import checkpoint_dataframe
from furrowlake.silver.events import (
    CLEAN_EVENTS_SQL,
    EVENT_FIELDS,
    EVENT_RULES,
    clean_events,
    curated_events_flow,
    curated_events_table,
    quarantined_events_flow,
    quarantined_events_table,
)
from furrowlake.sources.exports import APP_EVENTS
from furrowlake.storage.lakehouse import Lakehouse
from furrowlake.storage.tables import TableKind
from furrowlake.streaming.flows import Flow, Progress, run_flows

_BRONZE_ROW_KEY = ("_bronze_file", "_bronze_row")


def parse_timestamp_with_fallback(text: Column) -> Column:
    """Parse ISO 8601 or a legacy device format: ``dd/MM/yyyy HH:mm:ss`` in UTC, or 13-digit epoch milliseconds."""
    iso_text = regexp_replace(
        text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9:]{8})\z", "$3-$2-$1 $4"
    )
    epoch_millis = when(text.rlike(r"^[0-9]{13}\z"), text).cast("bigint")
    return coalesce(parse_instant(iso_text), timestamp_millis(epoch_millis))


def repair_events(raw_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Repair raw events that fail validation, and flag those that now pass as ``recovered``.

    A missing customer ID is filled from ``clean_df`` if the same session has exactly one distinct customer there.
    The quarantined values are preserved in the ``original`` struct.
    """
    session_customers_df = (
        clean_df.dropna(subset=["session_id"])
        .groupBy("session_id")
        .agg(
            when(
                F.min("customer_id") == F.max("customer_id"), F.min("customer_id")
            ).alias("_owner")
        )
    )
    typed_df = with_column_evaluated_once(
        raw_df.withColumn("_time_text", col("event_ts")),
        "event_ts",
        parse_instant("event_ts"),
    )
    repair_exprs = {
        "original": struct(*EVENT_FIELDS),
        "event_ts": parse_timestamp_with_fallback(col("_time_text")),
        "customer_id": coalesce("customer_id", "_owner"),
    }
    repaired_df = lookup_join(
        filter_invalid_rows(typed_df, EVENT_RULES), session_customers_df, ["session_id"]
    ).withColumns(repair_exprs)
    return repaired_df.withColumn("recovered", passes_all(EVENT_RULES)).drop(
        "_time_text", "_owner"
    )


def replay_quarantine(lake: Lakehouse) -> DataFrame:
    """Move repairable events from quarantine to the curated table, and return the outcome of each attempt.

    Repairs read from bronze because unparseable timestamps are stored as null in the quarantine table. A state table
    tracks the recovered bronze rows, making the job idempotent. Do not run it while events are being ingested.
    """
    run_flows([curated_events_flow(lake), quarantined_events_flow(lake)])
    bronze_df = lake.bronze.table("events_raw").read()
    row_key = (
        col("_metadata.file_path").alias("_bronze_file"),
        col("_metadata.row_index").alias("_bronze_row"),
    )
    keyed_df = bronze_df.select(*EVENT_FIELDS, *row_key)
    recovered_table = lake.silver.table("events_recovered", TableKind.STATE)
    attempts_df = repair_events(keyed_df, clean_events(bronze_df))
    recovered_table.declare(attempts_df.drop("original", "recovered").schema)
    attempts_df = checkpoint_dataframe(
        attempts_df.join(recovered_table.read(), list(_BRONZE_ROW_KEY), "left_anti")
    )

    recovered_table.append(attempts_df.filter("recovered"))
    run_flows(
        [
            Flow(
                Progress.of(recovered_table, lake.meta),
                recovered_table.stream,
                curated_events_table(lake).append_once,
            )
        ]
    )
    quarantined_events_table(lake).overwrite(
        attempts_df.filter("NOT recovered").select("original.*")
    )
    return attempts_df.select(*EVENT_FIELDS, "recovered")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event tables, then repair quarantined events and move the recovered ones to the curated table."""
    lake = Lakehouse.scratch(spark)
    attach_exports(lake, data_dir, [APP_EVENTS])
    return replay_quarantine(lake)


def promote_rescued_fields(bronze_df: DataFrame) -> DataFrame:
    """Promote rescued fields of well-formed bronze events to columns.

    A null ``customer_id`` is filled from the misnamed ``customerId`` field.
    """
    rescued_fields = JsonFields(col("_rescued"))
    campaign_fields = JsonFields(col("_campaign"))

    def string_or_null(field: JsonField) -> Column:
        return when(field.is_string, field.text)

    promoted_columns = {
        "customer_recovered": isnull("customer_id")
        & string_or_null(rescued_fields["customerId"]).isNotNull(),
        "customer_id": coalesce(
            "customer_id", string_or_null(rescued_fields["customerId"])
        ),
        "app_version": string_or_null(rescued_fields["app_version"]),
        "campaign_code": string_or_null(campaign_fields["code"]),
        "campaign_paid": STRICT_JSON.typed(campaign_fields["paid"], BooleanType()),
    }
    return (
        bronze_df.filter("NOT _malformed")
        .withColumn("_rescued", STRICT_JSON.parse(col("_rescued_data")))
        .withColumn("_campaign", STRICT_JSON.parse(rescued_fields["campaign"].json))
        .withColumns(promoted_columns)
        .drop("_rescued", "_campaign", "_malformed")
    )


def backfill_rescued_fields(lake: Lakehouse) -> DataFrame:
    """Rebuild ``events_widened`` entirely from bronze and return its rows. Bronze is not modified."""
    widened_df = promote_rescued_fields(lake.bronze.table("events_raw").read())
    return lake.silver.table("events_widened", TableKind.MATERIALIZED).refresh(
        widened_df
    )


REPAIRED_EVENTS_SQL = f"""
WITH owners AS (
    SELECT session_id, min(customer_id) AS owner FROM ({CLEAN_EVENTS_SQL})
    GROUP BY session_id HAVING count(DISTINCT customer_id) = 1
), repaired AS (
    SELECT event_id,
           CASE WHEN regexp_full_match(raw.event_ts, '[0-9]{{13}}') THEN epoch_ms(raw.event_ts::BIGINT)::TIMESTAMPTZ
                WHEN raw.event_ts LIKE '__/__/____ __:__:__'
                THEN try_strptime(raw.event_ts, '%d/%m/%Y %H:%M:%S')::TIMESTAMPTZ
                ELSE {instant_sql("raw.event_ts")} END AS event_ts,
           session_id, coalesce(raw.customer_id, owner) AS customer_id, event_type, product_id, channel
    FROM app_events raw LEFT JOIN owners USING (session_id)
    WHERE raw.customer_id IS NULL OR {instant_sql("raw.event_ts")} IS NULL
)
SELECT *, event_ts IS NOT NULL AND customer_id IS NOT NULL AS recovered FROM repaired
"""

"""Archived exports of raw business data: one Parquet file or directory per dataset, under a common directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from furrowlake.storage.folders import Folder, escape_glob
from furrowlake.storage.tables import MAX_FILE_AGE_OPTIONS


@dataclass(frozen=True)
class Export:
    """A dataset at ``<data_dir>/<name>.parquet``. Its ``drop_no`` column identifies each row's delivery batch."""

    name: str
    schema: str

    @property
    def pattern(self) -> str:
        """A glob matching only this export. Needed because streaming file sources reject a single-file path."""
        return f"{{{self.name}}}.parquet"

    def glob(self, spark: SparkSession, data_dir: str) -> str:
        """Return ``pattern`` as a fully qualified path."""
        return f"{escape_glob(Folder(spark, data_dir).path)}/{self.pattern}"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(
            f"{escape_glob(data_dir)}/{self.name}.parquet"
        )

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return (
            spark.readStream.schema(self.schema)
            .options(**MAX_FILE_AGE_OPTIONS)
            .parquet(self.glob(spark, data_dir))
        )


APP_EVENTS = Export(
    "app_events",
    "event_id string, event_ts string, session_id string, customer_id string, event_type string, product_id string,"
    " channel string, drop_no int",
)
ORDER_CHANGES = Export(
    "order_changes",
    "order_id string, customer_id string, order_status string, sales_channel string, order_total_eur decimal(18,4),"
    " item_count bigint, op_type string, op_ts timestamp, sequence_num bigint, is_deleted boolean,"
    " coupon_code string, drop_no int",
)
SENSOR_READINGS = Export(
    "sensor_readings",
    "reading_id bigint, sensor_id string, field_id string, customer_id string, event_ts timestamp,"
    " temperature double, humidity double, ph double, drop_no int",
)
WEATHER_FORECASTS = Export(
    "weather_forecasts",
    "field_id string, forecast_ts string, issued_at timestamp, temperature double, rain_mm double, drop_no int",
)
INVENTORY_SNAPSHOTS = Export(
    "inventory_snapshots",
    "warehouse_id string, product_id string, snapshot_ts string, quantity string, drop_no int",
)
PRODUCT_EXPORTS = Export(
    "product_exports",
    "product_id string, product_name string, category string, supplier string, price_eur decimal(12,2),"
    " exported_at timestamp, drop_no int",
)
TOPIC_MESSAGES = Export(
    "topic_messages",
    "topic string, msg_partition int, msg_offset bigint, msg_ts timestamp, msg_ts_type int, msg_key binary,"
    " msg_value binary, headers array<struct<key:string,value:binary>>",
)
LANDING_LINES = Export(
    "landing_lines", "file_path string, line_no bigint, line_text string, drop_no int"
)
LANDING_FILES = Export(
    "landing_files",
    "file_path string, modified_at timestamp, file_bytes binary, drop_no int",
)

"""Schema drift in the landed JSON datasets: when each field, and each of its types, first and last appeared."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, regexp_extract

from furrowlake.operators.json_rows import explode_json_fields
from furrowlake.sources.exports import LANDING_LINES

_DATASET_PATH_PATTERN = r"^[^/]*/(app_events|sensors|weather)_[^/]{2}\.json\z"


def count_json_field_occurrences(lines: DataFrame) -> DataFrame:
    """Return line and file counts and the first and last delivery per ``dataset``, field and JSON type.

    Lines that are not JSON objects are ignored.
    """
    return (
        explode_json_fields(lines, "line_text")
        .groupBy("dataset", "member_name", "json_kind")
        .agg(
            count("*").alias("line_count"),
            count_distinct("file_path").alias("file_count"),
            F.min("drop_no").alias("first_drop"),
            F.max("drop_no").alias("last_drop"),
        )
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each field, and each of its JSON types, appeared in the event, sensor and weather files."""
    dataset = regexp_extract("file_path", _DATASET_PATH_PATTERN, 1)
    return count_json_field_occurrences(
        LANDING_LINES.read(spark, data_dir)
        .withColumn("dataset", dataset)
        .filter("dataset <> ''")
    )


JSON_FIELD_OCCURRENCES_SQL = f"""
WITH objects AS (
    SELECT file_path, drop_no, regexp_extract(file_path, '{_DATASET_PATH_PATTERN}', 1) AS dataset,
           CASE WHEN json_valid(line_text) AND trim(line_text) LIKE '{{%' THEN line_text::JSON END AS doc
    FROM landing_lines
)
SELECT dataset, member.key AS member_name,
       CASE WHEN member.type LIKE '%BIGINT' THEN 'integer' WHEN member.type = 'DOUBLE' THEN 'number'
            WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_kind,
       count(*) AS line_count, count(DISTINCT file_path) AS file_count,
       min(drop_no) AS first_drop, max(drop_no) AS last_drop
FROM objects, json_each(doc) member WHERE dataset <> '' GROUP BY ALL
"""

"""Parse and infer schemas from a string column containing one JSON object per row."""

import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_and,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    isnull,
    lit,
    lower,
    nullif,
    schema_of_variant_agg,
    size,
    sort_array,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from furrowlake.functions.columns import column
from furrowlake.functions.json_objects import STRICT_JSON, JsonReader, JsonFields

RESCUE_SCHEMA = "_malformed boolean, _rescued_fields string, _rescued_data string"

MAX_COLUMNS = 10_000

_PARSED_COLUMN = "_parsed_members"
_LOST_MEMBERS_COLUMN = "_lost_members"


class TooManyColumnsError(ValueError):
    """The number of distinct JSON fields exceeds the column limit. ``first`` is the schema truncated to that limit."""

    def __init__(self, first: StructType):
        super().__init__(
            f"There are over {len(first)} new member names. Raise maxColumns, or declare a schema."
        )
        self.first = first


def _parse_documents(
    df: DataFrame, json_col: str, reader: JsonReader
) -> tuple[DataFrame, JsonFields]:
    return df.withColumn(_PARSED_COLUMN, reader.parse(column(json_col))), JsonFields(
        col(_PARSED_COLUMN)
    )


def expand_json_fields(
    df: DataFrame,
    json_col: str,
    schema: StructType,
    rescue: bool = False,
    reader: JsonReader = STRICT_JSON,
) -> DataFrame:
    """Add one column per field of ``schema``, matching JSON fields by exact name.

    With ``rescue``, add the ``RESCUE_SCHEMA`` columns to preserve data that would otherwise be dropped: undeclared
    fields, values with a type mismatch, and the raw text of any document that is not a single JSON object.
    """
    parsed_df, json_fields = _parse_documents(df, json_col, reader)
    typed_columns = {
        field.name: reader.typed(json_fields[field.name], field.dataType)
        for field in schema
    }
    columns = [
        *map(column, df.columns),
        *(value.alias(name) for name, value in typed_columns.items()),
    ]
    if not rescue:
        return parsed_df.select(*columns)
    is_malformed = isnull(_PARSED_COLUMN)
    has_rescued = size(_LOST_MEMBERS_COLUMN) > 0
    return parsed_df.withColumn(
        _LOST_MEMBERS_COLUMN, _rescued_field_names(json_fields, schema, typed_columns)
    ).select(
        *columns,
        is_malformed.alias("_malformed"),
        when(has_rescued, array_join(_LOST_MEMBERS_COLUMN, ",")).alias(
            "_rescued_fields"
        ),
        when(is_malformed, column(json_col))
        .when(has_rescued, json_fields.as_json(col(_LOST_MEMBERS_COLUMN)))
        .alias("_rescued_data"),
    )


def _rescued_field_names(
    json_fields: JsonFields, schema: StructType, typed_columns: Mapping[str, Column]
) -> Column:
    """Return the sorted names of JSON fields that are undeclared or do not match their declared type."""
    undeclared = F.filter(json_fields.names, lambda name: ~name.isin(schema.names))
    type_mismatches = (
        when(
            ~json_fields[field.name].is_null & typed_columns[field.name].isNull(),
            field.name,
        )
        for field in schema
        if field.dataType != StringType()
    )
    return sort_array(concat(undeclared, array_compact(array(*type_mismatches))))


def explode_json_fields(
    df: DataFrame, json_col: str, reader: JsonReader = STRICT_JSON
) -> DataFrame:
    """Return one row per top-level field of each JSON object, with ``member_name``, ``json_kind`` and ``text``."""
    other_columns = [column(name) for name in df.columns if name != json_col]
    parsed_df, json_fields = _parse_documents(df, json_col, reader)
    field = json_fields[col("member_name")]
    exploded_df = parsed_df.withColumn("member_name", explode(json_fields.names))
    return exploded_df.select(
        *other_columns,
        "member_name",
        field.kind.alias("json_kind"),
        field.text.alias("text"),
    )


def infer_schema(
    df: DataFrame,
    json_col: str,
    reader: JsonReader = STRICT_JSON,
    ignored_fields: Collection[str] = (),
    max_columns: int = MAX_COLUMNS,
) -> StructType:
    """Infer a schema, excluding ``ignored_fields``. Mixed types become strings and all-null fields get ``NullType``.

    Collects one row per field name to the driver, so exceeding ``max_columns`` raises ``TooManyColumnsError``.
    """
    kind = col("json_kind")
    field_stats = (
        explode_json_fields(df.select(json_col), json_col, reader)
        .filter(~col("member_name").isin(list(ignored_fields)))
        .groupBy("member_name")
        .agg(
            count("*").alias("lines"),
            collect_set(nullif(kind, lit("null"))).alias("kinds"),
            bool_and(
                (kind != "integer") | col("text").try_cast("bigint").isNotNull()
            ).alias("fits_64_bits"),
            schema_of_variant_agg(
                when(kind.isin("object", "array"), try_parse_json("text"))
            ).alias("nested"),
        )
        .orderBy(lower("member_name"), desc("lines"), "member_name")
        .take(max_columns + 1)
    )
    fields = [
        StructField(stats.member_name, _infer_field_type(stats))
        for stats in field_stats
    ]
    if len(fields) > max_columns:
        raise TooManyColumnsError(StructType(fields[:-1]))
    return StructType(fields)


def _infer_field_type(stats: Row) -> DataType:
    match sorted(stats.kinds):
        case []:
            return NullType()
        case ["integer"] if stats.fits_64_bits:
            return LongType()
        case ["integer"] | ["number"] | ["integer", "number"]:
            return DoubleType()
        case ["boolean"]:
            return BooleanType()
        # Values with duplicate keys cannot be parsed as variants, so they have no inferred schema.
        case ["object"] if stats.nested == "VOID":
            return _to_parquet_compatible_type(StructType())
        case ["array"] if stats.nested == "VOID":
            return ArrayType(StringType())
        case ["object"] | ["array"]:
            ddl = re.sub(
                r"(`[^`]*`)|OBJECT<", lambda m: m[1] or "STRUCT<", stats.nested
            )
            return _to_parquet_compatible_type(DataType.fromDDL(ddl))
    return StringType()


def _to_parquet_compatible_type(data_type: DataType) -> DataType:
    """Apply the top-level inference rules to a nested type. Parquet has no empty struct, so ``{}`` becomes a map."""
    match data_type:
        case StructType() if not data_type.fields:
            return MapType(StringType(), StringType())
        case StructType():
            return StructType(
                [
                    StructField(field.name, _to_parquet_compatible_type(field.dataType))
                    for field in data_type
                ]
            )
        case ArrayType():
            return ArrayType(_to_parquet_compatible_type(data_type.elementType))
        case DecimalType():
            return DoubleType()
        case VariantType():
            return StringType()
    return data_type

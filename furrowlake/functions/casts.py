"""Safe casts that return null for invalid values, leaving data quality rules to handle the affected rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    struct,
    transform,
    try_to_date,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampType,
)

from furrowlake.functions.columns import column, with_column_evaluated_once
from furrowlake.functions.times import parse_instant

# Lossless type widenings that the Parquet reader applies to existing files, ordered from narrowest to widest.
_WIDENING_CHAINS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (FloatType(), DoubleType()),
)


def same_type(left: DataType, right: DataType) -> bool:
    """Return whether two types are equal, ignoring nullability and metadata."""
    return left.simpleString() == right.simpleString()


def widens_to(source: DataType, target: DataType) -> bool:
    """Return whether Parquet files written as ``source`` can be read losslessly as ``target``."""
    match source, target:
        case StructType(), StructType():
            return all(
                f.name in target.names
                and widens_to(f.dataType, target[f.name].dataType)
                for f in source
            )
        case ArrayType(), ArrayType():
            return widens_to(source.elementType, target.elementType)
    return same_type(source, target) or any(
        source in c and target in c[c.index(source) :] for c in _WIDENING_CHAINS
    )


def finite_or_null(number: str | Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), column(number))


def convert(value: Column, source: DataType, target: DataType) -> Column:
    """Cast ``value`` from ``source`` to ``target``.

    Struct fields are matched by exact name. Timestamp strings must be ISO 8601. Integer strings must contain only
    digits, with an optional sign and surrounding spaces.
    """
    if same_type(source, target):
        return value
    match source, target:
        case StructType(), StructType():
            return when(
                value.isNotNull(),
                struct(*convert_fields(value.getField, source, target)),
            )
        case ArrayType(), ArrayType():
            return transform(
                value,
                lambda element: convert(
                    element, source.elementType, target.elementType
                ),
            )
        case StringType(), TimestampType():
            return parse_instant(value)
        case StringType(), IntegralType():
            return when(value.rlike(r"^ *[+-]?[0-9]+ *\z"), value).try_cast(target)
    return value.try_cast(target)


def read_text(text: Column, target: DataType, options: Mapping[str, str]) -> Column:
    """Cast a string like ``convert``, honoring the ``timestampformat`` and ``dateformat`` reader options."""
    match target:
        case TimestampType() if "timestampformat" in options:
            return try_to_timestamp(text, lit(options["timestampformat"]))
        case DateType() if "dateformat" in options:
            return try_to_date(text, options["dateformat"])
    return convert(text, StringType(), target)


def convert_fields(
    get_field: Callable[[str], Column], source: StructType, target: StructType
) -> list[Column]:
    """Cast ``get_field(name)`` for each field in ``target``, using null for fields missing from ``source``."""
    return [
        (
            convert(
                get_field(field.name), source[field.name].dataType, field.dataType
            ).alias(field.name)
            if field.name in source.names
            else lit(None).cast(field.dataType).alias(field.name)
        )
        for field in target
    ]


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast ``df`` to a DDL schema, dropping extra columns and filling missing ones with null."""
    target = StructType.fromDDL(schema)
    source_types = dict(df.dtypes)
    for field in target:
        if (
            field.dataType == TimestampType()
            and source_types.get(field.name) == "string"
        ):
            df = with_column_evaluated_once(df, field.name, parse_instant(field.name))
    return df.select(*convert_fields(column, df.schema, target))

"""Find tables in the catalog and count their rows."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from furrowlake.functions.columns import quoted
from furrowlake.operators.changes import WEIGHT
from furrowlake.session import create_small_dataframe
from furrowlake.storage.edited_tables import MergeOnReadTable
from furrowlake.storage.tables import KIND_PROPERTY, Namespace, Table, TableKind

REFINED_KINDS = (TableKind.STREAMING, TableKind.MATERIALIZED)


def find_tables(
    spark: SparkSession,
    catalog: str,
    schema_pattern: str,
    kinds: Collection[TableKind] = REFINED_KINDS,
) -> list[Table]:
    """Return the tables of the given kinds whose schema name matches a SQL ``LIKE`` pattern."""
    tables = []
    schemas = (
        spark.sql(f"SHOW SCHEMAS IN {quoted(catalog)}")
        .toDF("name")
        .filter(col("name").like(schema_pattern))
    )
    for namespace in (
        Namespace(spark, schema, catalog) for (schema,) in schemas.collect()
    ):
        table_listing = (
            spark.sql(f"SHOW TABLES IN {namespace.identifier}")
            .filter("NOT isTemporary")
            .collect()
        )
        for table in (namespace.table(row.tableName) for row in table_listing):
            if (
                dict(spark.sql(f"SHOW TBLPROPERTIES {table.identifier}").collect()).get(
                    KIND_PROPERTY
                )
                in kinds
            ):
                tables.append(table)
    return tables


def count_rows(
    spark: SparkSession,
    catalog: str,
    schema_pattern: str,
    kinds: Collection[TableKind] = REFINED_KINDS,
) -> DataFrame:
    """Return ``table_name`` (``schema.table``) and ``row_count`` per table, reading only file footers and weights."""
    count_dfs = [
        create_small_dataframe(spark, [], "table_name string, row_count bigint")
    ]
    for table in find_tables(spark, catalog, schema_pattern, kinds):
        edits = MergeOnReadTable(table).edits
        df, row_count = (
            (edits.read(), zeroifnull(F.sum(WEIGHT)))
            if edits.exists()
            else (table.read(), count("*"))
        )
        count_dfs.append(
            df.select(lit(f"{table.namespace.name}.{table.name}"), row_count)
        )
    return reduce(DataFrame.union, count_dfs)

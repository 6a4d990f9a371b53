"""Helpers for comparing Spark results with expected rows."""

import math
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from furrowlake.session import build_session
from furrowlake.storage.lakehouse import Lakehouse


def local_session(base_dir: Path) -> SparkSession:
    """Create a small session with all files under ``base_dir``. Its non-UTC time zone must not affect results."""
    conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    spark = build_session("local[*]", conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def sample_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def list_data_files(lake: Lakehouse) -> set[tuple[str, int]]:
    """Return the path and modification time of every Parquet file in a lakehouse, excluding the refresh log."""
    paths = Path(lake.root.removeprefix("file:")).rglob("part-*.parquet")
    return {
        (str(path), path.stat().st_mtime_ns)
        for path in paths
        if "refresh_log" not in path.parts
    }


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


@contextmanager
def running_ahead(
    request: pytest.FixtureRequest, parameter: str, work: Callable
) -> Iterator[dict]:
    """Run ``work`` concurrently for each value of ``parameter`` in the selected tests, since small jobs mostly wait."""
    test_params = (
        test.callspec.params
        for test in request.session.items
        if hasattr(test, "callspec")
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            params[parameter]: pool.submit(work, params[parameter])
            for params in test_params
            if parameter in params
        }


def run_sql(sql: str, data_dir: str, **filters: str) -> pa.Table:
    """Run a query in DuckDB, with each export in ``data_dir`` registered as a view and optionally filtered."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            relation = connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            )
            relation.filter(filters.get(path.stem, "true")).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect rows as plain tuples, with timestamps in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    return [tuple(row) for row in table]


def _canonical_repr(value: object) -> str:
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return repr(
        Decimal(value).normalize() + 0 if isinstance(value, int | Decimal) else value
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        "" if isinstance(value, float) else _canonical_repr(value) for value in row
    ]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(actual, expected) -> None:
    """Assert that both inputs contain the same rows, ignoring order. Floats are compared with a small tolerance."""
    actual_rows, expected_rows = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, wanted {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as DuckDB's result for ``sql``."""
    actual = actual_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema, strict=True):
        assert left.type == right.type or pa.types.is_nested(
            left.type
        ), f"{left} is not {right}"
    assert_rows_equal(actual, expected)

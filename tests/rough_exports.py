"""Build a dirty copy of the exports for tests, with extra nulls, duplicates, conflicts, late-arriving rows and skew."""

import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NON_NULLABLE_COLUMNS = {
    "drop_no",
    "reading_id",
    "sensor_id",
    "issued_at",
    "exported_at",
}

# The column to skew in each export: about a third of the rows are assigned a single hot key.
SKEWED_COLUMNS = {
    "app_events": "customer_id",
    "order_changes": "order_id",
    "sensor_readings": "sensor_id",
    "weather_forecasts": "field_id",
    "inventory_snapshots": "product_id",
    "product_exports": "product_id",
}
COPIED_EXPORTS = ("topic_messages", "landing_lines", "landing_files")


def _make_dirty_rows(
    rows: list[dict], skewed_column: str, rng: random.Random
) -> list[dict]:
    hot_key = min(row[skewed_column] for row in rows if row[skewed_column])
    for row in rows:
        if rng.random() < 1 / 3:
            row[skewed_column] = hot_key
        row.update(
            {
                column: None
                for column in row
                if column not in NON_NULLABLE_COLUMNS and rng.random() < 0.02
            }
        )
    duplicates = [
        {**row, "drop_no": rng.randrange(12)}
        for row in rng.sample(rows, len(rows) // 10)
    ]
    for duplicate in duplicates[::2]:
        column = rng.choice(list(duplicate))
        duplicate[column] = rng.choice(rows)[column]
    return rows + duplicates


def write_dirty_copy(data_dir: str, target_dir: Path) -> None:
    """Write each dirty export as a directory of two Parquet files, and copy the other exports unchanged."""
    rng = random.Random(7)
    for name, skewed_column in SKEWED_COLUMNS.items():
        original = pq.read_table(f"{data_dir}/{name}.parquet")
        rows = _make_dirty_rows(original.to_pylist(), skewed_column, rng)
        export_dir = target_dir / f"{name}.parquet"
        export_dir.mkdir()
        for part in range(2):
            pq.write_table(
                pa.Table.from_pylist(rows[part::2], original.schema),
                export_dir / f"part-{part}.parquet",
            )
    for name in COPIED_EXPORTS:
        shutil.copyfile(f"{data_dir}/{name}.parquet", target_dir / f"{name}.parquet")

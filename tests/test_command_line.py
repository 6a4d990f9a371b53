import json
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from furrowlake.cli import main
from furrowlake.gold.customers import CUSTOMER_VIEW_SQL
from furrowlake.jobs import find_jobs
from furrowlake.plans.farm import FARM_TABLES_SQL
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    list_data_files,
    sample_data_dir,
)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    events = [
        {"customer_id": "C1", "event_ts": "2026-01-01T10:00:00"},
        {"event_id": "anonymous"},
    ]
    (landing_dir / "app_events_00.json").write_text("\n".join(map(json.dumps, events)))
    order = {"order_id": "O1", "customer_id": "C2", "order_total_eur": 9.5}
    change = {**order, "op_type": "I", "op_ts": at("2026-01-02"), "sequence_num": 1}
    pq.write_table(
        pa.Table.from_pylist([change]), landing_dir / "orders_cdc_00.parquet"
    )
    return landing_dir


def shop(lake, landing_dir):
    return main(
        [
            "shop",
            "--root",
            lake.root,
            "--prefix",
            lake.prefix,
            "--landing",
            str(landing_dir),
        ]
    )


@pytest.mark.parametrize(
    ("source", "exit_code", "report"),
    [
        ({}, 0, "finished|2"),
        (
            {"schema": "event_id string", "schemaEvolutionMode": "failOnNewColumns"},
            1,
            "raw failed",
        ),
        ({"colour": "red"}, 2, "unknown keys"),
    ],
)
def test_ingest_exit_code_and_output(
    lake, landing, tmp_path, capsys, source, exit_code, report
):
    spec_path = tmp_path / "spec.json"
    spec_path.write_text(
        json.dumps(
            {
                "source": {"format": "json", "path": "*.json", **source},
                "sink": {"name": "raw"},
            }
        )
    )
    args = [
        "--config",
        str(spec_path),
        "--schema",
        lake.bronze.name,
        "--landing",
        str(landing),
        "--meta",
        lake.meta,
    ]
    assert main(["ingest", *args]) == exit_code
    assert report in "".join(capsys.readouterr())


def test_shop_job_is_idempotent_and_matches_audit_report(lake, landing, capsys):
    expected = [
        ("C1", 0, 0, 0, None, 1, at("2026-01-01 10:00")),
        ("C2", 1, Decimal("9.5"), Decimal("9.5"), at("2026-01-02"), 0, None),
    ]
    for _ in range(2):
        assert shop(lake, landing) == 0
        assert_rows_equal(lake.gold.table("customer_360").read(), expected)
        report = capsys.readouterr().out
    assert main(["audit", "--schemas", lake.schema_pattern]) == 0
    assert capsys.readouterr().out == report and report.count(lake.prefix) == 5


def test_silver_is_skipped_when_ingestion_fails(lake, landing):
    # Simulate a corrupt Parquet file.
    (landing / "orders_cdc_01.parquet").write_bytes(b"half an upload")
    assert shop(lake, landing) == 1
    assert lake.bronze.table("events_raw").read().count() == 2
    assert not lake.silver.table("events_curated").exists()


def test_farm_job_is_idempotent_across_equivalent_export_paths(lake, capsys):
    data_dir = sample_data_dir("sf0.001")
    args = ["farm", "--root", lake.root, "--prefix", lake.prefix, "--live"]
    assert main([*args, "--exports", data_dir, "--compact"]) == 0
    report = capsys.readouterr().out
    files_before = list_data_files(lake)
    assert main([*args, "--exports", f"{data_dir}/../sf0.001/"]) == 0
    assert capsys.readouterr().out == report
    assert not [
        path
        for path, _ in list_data_files(lake) ^ files_before
        if "customer_360" not in path
    ]
    assert [report.count(f"|{layer}") for layer in ("bronze", "silver", "gold")] == [
        6,
        9 + 2,
        4 + 6,
    ]
    for name, sql in FARM_TABLES_SQL.items():
        layer, table = name.split(".")
        assert_matches_sql(
            getattr(lake, layer)
            .table(table)
            .read()
            .drop("_ingested_at", "_ingested_year_month"),
            sql,
            data_dir,
        )


def test_run_command_executes_named_job_and_writes_full_result(spark, tmp_path):
    data_dir = sample_data_dir("sf0.001")
    output_dir = str(tmp_path / "result")
    assert (
        main(["run", "customer_360", "--exports", data_dir, "--output", output_dir])
        == 0
    )
    assert_matches_sql(spark.read.parquet(output_dir), CUSTOMER_VIEW_SQL, data_dir)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in find_jobs() if f"`{name}`" not in readme] == []

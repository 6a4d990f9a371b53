"""Tests for ingesting landing files into bronze. All corrupt files and malformed lines are synthetic."""

import gzip
import json
import os
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from furrowlake import FlowsFailed, Ingestor, SpecError
from furrowlake.audits.landed_files import compute_file_coverage
from furrowlake.ingest.schemas import NewColumnsError, SchemaDriftError
from furrowlake.ingest.spec import load_packaged_flow
from furrowlake.sources import files
from furrowlake.sources.files import LINEAGE_TYPES, CorruptFilesError
from tests.avro_library import AvroLibrary, string_record
from tests.support import assert_rows_equal, at, collect_rows


class FileFlowHarness:
    """Write files to a landing folder and run a flow that ingests them into the ``raw`` table."""

    def __init__(self, lake, folder: Path):
        folder.mkdir()
        self.lake, self.folder = lake, folder

    def lines(self, name, *lines):
        (self.folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )

    def parquet(self, name, **columns):
        pq.write_table(pa.table(columns), self.folder / name)

    def ingestor(self, **settings):
        return Ingestor.into(self.lake, str(self.folder), **settings)

    def run(self, file_format, sink=None, **source):
        ingestor = self.ingestor()
        ingestor.run(flow(file_format, sink, **source))
        return ingestor.read("raw")

    def failure(self, file_format, **source):
        with pytest.raises(FlowsFailed) as exc_info:
            self.run(file_format, **source)
        return exc_info.value.outcomes[0].error


def flow(file_format, sink=None, **source):
    return {
        "source": {"format": file_format, "path": "*", **source},
        "sink": {"name": "raw", **(sink or {})},
    }


def int32_array(*values):
    return pa.array(values, pa.int32())


@pytest.fixture
def site(lake, tmp_path):
    return FileFlowHarness(lake, tmp_path / "landing [new]")


def test_ingests_each_matching_file_once_regardless_of_age(site):
    source = {"path": "events_??.json", "schema": "id int"}
    site.lines("events_+%.json", '{"id": 1}', "", "  ", '{"id": 1}')
    site.lines("events_01.json.tmp", '{"id": 9}')
    bronze_df = site.run("json", **source)
    assert bronze_df.columns == ["_ingested_at", *LINEAGE_TYPES, "id", "source_file"]
    site.lines("events_ 2.json", '{"id": 2}')
    os.utime(site.folder / "events_ 2.json", (1, 1))
    for _ in range(2):
        bronze_df = site.run("json", **source).select("source_file", "id")
        assert_rows_equal(
            bronze_df,
            [("events_+%.json", 1), ("events_+%.json", 1), ("events_ 2.json", 2)],
        )


@pytest.mark.parametrize(
    "file_format", ["json", "csv", "parquet", "avro", "binaryFile"]
)
def test_flow_without_files_creates_empty_table(site, file_format):
    assert site.run(file_format).count() == 0


def test_multiline_json_supports_objects_arrays_and_gzip(site):
    (site.folder / "a.json.gz").write_bytes(gzip.compress(b'{\n  "id": 1\n}\n'))
    site.lines("b.json", "[", '{"id": 2},', '{"id": 3}', "]")
    assert_rows_equal(
        site.run("json", options={"multiLine": True}).select("id"), [(1,), (2,), (3,)]
    )


def test_applies_json_reader_options(site):
    (site.folder / "a.json").write_bytes(
        "{name: 'año', day: '31.12.2025'} // a comment\n".encode("latin-1")
    )
    lenient_options = dict.fromkeys(
        ["allowComments", "allowSingleQuotes", "allowUnquotedFieldNames"], True
    )
    options = {**lenient_options, "encoding": "ISO-8859-1", "dateFormat": "dd.MM.yyyy"}
    bronze_df = site.run("json", schemaHints="day date", options=options)
    assert_rows_equal(bronze_df.select("name", "day"), [("año", date(2025, 12, 31))])


def test_csv_columns_are_mapped_by_per_file_header(site):
    site.lines("a.csv", "id;note", '1;"a;""b"""', "2", "x; padded ;surplus", '3;""')
    site.lines("b.csv", "", "note;aisle;id", "c;7;4", "   ")
    site.lines("c.csv", "id", "5")
    site.lines("empty.csv", "")
    options = {"header": True, "sep": ";", "escape": '"'}
    bronze_df = site.run("csv", schema="id int, note string", options=options).select(
        "id", "note"
    )
    assert_rows_equal(
        bronze_df,
        [(1, 'a;"b"'), (2, None), (None, " padded "), (3, None), (4, "c"), (5, None)],
    )


def test_duplicate_csv_headers_resolve_to_first_case_sensitive_match(site):
    site.lines("a.csv", "Quantity,quantity,id2", "1,2,3")
    site.lines("b.csv", "id2,quantity,,quantity", "4,5,6,7")
    bronze_df = site.run(
        "csv", schema="quantity int, id2 int", options={"header": True}
    )
    assert_rows_equal(bronze_df.select("quantity", "id2"), [(2, 3), (5, 4)])


def test_csv_without_header_is_read_by_position(site):
    site.lines("a.csv", "1", "2,2026-01-01T10:00:00")
    bronze_df = site.run("csv", schema="id int, seen timestamp").select("id", "seen")
    assert_rows_equal(bronze_df, [(1, None), (2, at("2026-01-01 10:00"))])


def test_avro_containers_are_read_with_their_writer_schema_and_codec(spark, site):
    codecs = ["null", "deflate", "snappy", "zstandard", "bzip2", "xz"]
    for codec in codecs:
        AvroLibrary(spark, string_record("id")).write_container(
            site.folder / codec, [[{"id": codec}]] * 2, codec
        )
    evolved_writer = AvroLibrary(spark, string_record("version", "id"))
    evolved_writer.write_container(
        site.folder / "newer", [[{"version": "2", "id": ""}]]
    )
    evolved_writer.write_container(site.folder / "no records", [])
    assert_rows_equal(
        site.run("avro").select("id", "version"),
        [(codec, None) for codec in codecs * 2] + [("", "2")],
    )


def test_large_avro_container_is_split_across_tasks(spark, site):
    blocks = [
        [{"id": f"{block}-{row}"} for row in range(block % 4 + 1)]
        for block in range(30)
    ]
    AvroLibrary(spark, string_record("id")).write_container(
        site.folder / "a.avro", blocks
    )
    bronze_df = site.run("avro", options={"rangeBytes": 37})
    assert_rows_equal(
        bronze_df.select("id"),
        [(record["id"],) for block in blocks for record in block],
    )
    assert bronze_df.select("_file_block_start").distinct().count() > 10


def test_corrupt_file_is_reported_and_can_be_ignored(site):
    site.parquet("good.parquet", id=[1])
    (site.folder / "torn.parquet").write_bytes(b"PAR1 and no more")
    error = site.failure("parquet")
    assert isinstance(error, CorruptFilesError) and "torn.parquet" in str(error)
    assert_rows_equal(
        site.run("parquet", options={"ignoreCorruptFiles": True}).select("id"), [(1,)]
    )


def test_truncated_avro_container_is_reported(spark, site):
    path = site.folder / "torn.avro"
    AvroLibrary(spark, string_record("id")).write_container(
        path, [[{"id": "a"}], [{"id": "b"}]]
    )
    path.write_bytes(path.read_bytes()[:-5])
    assert "torn.avro" in str(site.failure("avro"))


def test_flow_outcome_lists_ignored_corrupt_files(spark, site):
    path = site.folder / "site1" / "app_events_1.avro"
    path.parent.mkdir()
    AvroLibrary(spark, string_record("id")).write_container(
        path, [[{"id": "a"}], [{"id": "b"}]]
    )
    path.write_bytes(path.read_bytes()[:-5])
    path.with_name("app_events_2.avro").write_bytes(b"no container")
    (outcome,) = site.ingestor().run(load_packaged_flow("uploads", "event_uploads_raw"))
    assert [
        message.partition("site1/")[2].split()[0] for message in outcome.damaged_files
    ] == [path.name, "app_events_2.avro"]
    assert_rows_equal(site.ingestor().read(outcome.flow).select("id"), [("a",)])


def test_parquet_row_index_matches_position_in_file(site):
    pq.write_table(
        pa.table({"id": range(50)}), site.folder / "a.parquet", row_group_size=7
    )
    assert_rows_equal(
        site.run("parquet").select("_row_index", "id"), [(i, i) for i in range(50)]
    )


def test_binary_files_are_stored_whole(site):
    (site.folder / "scan.pgm").write_bytes(b"\x00\xff")
    (site.folder / "empty.pgm").write_bytes(b"")
    os.utime(site.folder / "scan.pgm", (60, 60))
    bronze_df = site.run("binaryFile").select(
        "source_file", "modificationTime", "length", "content"
    )
    assert_rows_equal(bronze_df, [("scan.pgm", at("1970-01-01 00:01"), 2, b"\x00\xff")])


def test_new_columns_are_added_with_nulls_for_existing_rows(site):
    site.lines("a.json", '{"id": 1, "campaign": {"code": "x"}}')
    site.run("json")
    site.lines(
        "b.json", '{"id": 2, "note": "n", "campaign": {"paid": true}}', "not JSON"
    )
    bronze_df = site.run("json").select("id", "note", "campaign.code", "campaign.paid")
    assert_rows_equal(
        bronze_df,
        [(1, None, "x", None), (2, "n", None, True), (None, None, None, None)],
    )


@pytest.mark.parametrize("files_per_run", [1, 3])
def test_field_type_is_inferred_from_first_non_null_value(site, files_per_run):
    for file_number, value in enumerate([None, None, 1.5], 1):
        site.lines(
            f"{file_number}.json",
            json.dumps(
                {
                    "wind": value,
                    "gust": {"at": file_number, "speed": value},
                    "never": None,
                }
            ),
        )
        if file_number % files_per_run == 0:
            bronze_df = site.run("json")
    bronze_df = bronze_df.select("wind", "gust.speed", "never")
    assert bronze_df.dtypes == [
        ("wind", "double"),
        ("speed", "double"),
        ("never", "string"),
    ]
    assert_rows_equal(
        bronze_df, [(None, None, None), (None, None, None), (1.5, 1.5, None)]
    )
    site.lines("4.json", '{"wind": "calm"}')
    assert "wind is double" in str(site.failure("json"))


@pytest.mark.parametrize(
    "mode", ["none", "rescue", "failOnNewColumns", "addNewColumns"]
)
@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_result_is_independent_of_batch_size(site, monkeypatch, mode, file_format):
    monkeypatch.setattr(files, "FILES_PER_BATCH", 1)
    site.lines("1.json", '{"a": 1}')
    site.parquet("1.parquet", a=pa.array([1], pa.float32()))
    os.utime(site.folder / f"1.{file_format}", (1, 1))
    site.lines("2.json", '{"a": 0.1, "b": true}')
    site.parquet("2.parquet", a=[0.1], b=[True])
    options = {"maxFilesPerTrigger": 1} if file_format == "json" else {}
    bronze_df = site.run(
        file_format, path=f"*.{file_format}", schemaEvolutionMode=mode, options=options
    )
    # Rescue mode stores a Parquet value of a narrower type in _rescued_data instead of casting it.
    a_expr = (
        "coalesce(a, get_json_object(_rescued_data, '$.a'))"
        if mode == "rescue"
        else "a"
    )
    assert_rows_equal(bronze_df.selectExpr(a_expr, "b"), [(1.0, None), (0.1, True)])
    assert len(site.lake.bronze.table("raw").batches()) == 2


def test_exceeding_max_columns_fails_and_strict_mode_reports_some_new_columns(site):
    site.lines("a.json", '{"a": 1, "b": 2, "c": 3, "d": 4}')
    assert "maxColumns" in str(site.failure("json", options={"maxColumns": 2}))
    error = site.failure(
        "json",
        schema="a int",
        schemaEvolutionMode="failOnNewColumns",
        options={"maxColumns": 2},
    )
    assert error.columns.names == ["b", "c"]


def test_inferred_schema_persists_without_original_files(site):
    site.lines("a.json", '{"weight": 0.5, "old": true}')
    site.run("json")
    site.lines("a.json", '{"overwritten": 1}')
    site.lines("b.json", '{"weight": 2}')
    assert_rows_equal(
        site.run("json").select("weight", "old"), [(0.5, True), (2.0, None)]
    )
    stored_schema_df = (
        site.ingestor().remembered_columns(["raw"]).select("column_name", "kind")
    )
    assert_rows_equal(stored_schema_df, [("old", "boolean"), ("weight", "double")])


def test_colliding_column_names_get_numeric_suffixes(site):
    site.lines(
        "a.json",
        '{"id": 1, "ID": 2, "a.b": 3, "_ingested_at": 4, "_file_name": 5}',
        '{"id": 6}',
    )
    bronze_df = site.run("json").select(
        "id", "ID_2", "`a.b`", "_ingested_at_2", "_file_name_2", "_file_name"
    )
    assert_rows_equal(
        bronze_df, [(1, 2, 3, 4, 5, "a.json"), (6, None, None, None, None, "a.json")]
    )


def test_all_null_column_keeps_its_name_on_case_collision(site):
    site.lines("a.json", '{"id": null, "ID": 2}', '{"id": null}')
    assert_rows_equal(site.run("json").select("id", "ID_2"), [(None, 2), (None, None)])


def test_schema_hints_override_inferred_types(site):
    site.lines(
        "a.json",
        '{"at": "2026-01-01T01:00:00+01:00", "rain": 1.005, "id": 1}',
        '{"at": "soon", "rain": "x"}',
    )
    bronze_df = site.run(
        "json", schemaHints="at timestamp, rain decimal(6,2), snow double"
    )
    assert_rows_equal(
        bronze_df.select("at", "rain", "snow", "id"),
        [(at("2026-01-01"), Decimal("1.01"), None, 1), (None,) * 4],
    )


def test_types_widen_only_in_type_widening_mode(site):
    widening_config = {"schemaEvolutionMode": "addNewColumnsWithTypeWidening"}
    site.parquet(
        "a.parquet", amount=int32_array(5), weight=pa.array([0.25], pa.float32())
    )
    site.run("parquet")
    site.parquet("b.parquet", weight=[0.1], amount=[5_000_000_000])
    assert isinstance(site.failure("parquet"), SchemaDriftError)
    assert_rows_equal(
        site.run("parquet", **widening_config).select("amount", "weight"),
        [(5, 0.25), (5_000_000_000, 0.1)],
    )
    site.parquet("c.parquet", amount=["many"])
    assert "amount is bigint" in str(site.failure("parquet", **widening_config))


def test_mistyped_or_undeclared_parquet_columns_are_rescued(site):
    site.parquet("a.parquet", id=int32_array(1), amount=int32_array(5))
    site.parquet(
        "b.parquet", id=int32_array(2, 3), amount=["6", None], note=["x", None]
    )
    bronze_df = site.run(
        "parquet", schema="id int, amount int", schemaEvolutionMode="rescue"
    )
    rows = sorted(
        collect_rows(
            bronze_df.select("id", "amount", "_rescued_fields", "_rescued_data")
        )
    )
    assert [row[:3] for row in rows] == [
        (1, 5, None),
        (2, None, "amount,note"),
        (3, None, None),
    ]
    assert [row[3] and json.loads(row[3]) for row in rows] == [
        None,
        {"amount": "6", "note": "x"},
        None,
    ]


def test_unparseable_csv_values_are_rescued(site):
    site.lines("a.csv", "id,amount", "1,5", "2,many")
    bronze_df = site.run(
        "csv",
        schema="id int, amount int",
        schemaEvolutionMode="rescue",
        options={"header": True},
    )
    assert_rows_equal(
        bronze_df.select("id", "amount", "_rescued_data"),
        [(1, 5, None), (2, None, '{"amount":"many"}')],
    )


def test_strict_mode_rejects_batch_until_new_columns_are_declared(site):
    strict_config = {"schemaEvolutionMode": "failOnNewColumns"}
    site.lines("a.json", '{"id": 1}')
    site.run("json", schema="id int", **strict_config)
    site.lines("b.json", '{"id": 2}', '{"id": 3, "note": null}')
    error = site.failure("json", schema="id int", **strict_config)
    assert isinstance(error, NewColumnsError) and error.columns.names == ["note"]
    assert site.ingestor().read("raw").count() == 1
    assert_rows_equal(
        site.run("json", schema="id int, note string", **strict_config).select("id"),
        [(1,), (2,), (3,)],
    )


def test_declared_schema_allows_dropped_columns_but_rejects_incompatible_types(site):
    site.lines("a.json", '{"id": 1, "note": "x"}')
    site.run("json", schema="id int, note string")
    site.lines("b.json", '{"id": 2, "note": "y"}')
    assert "cannot be read as" in str(site.failure("json", schema="id int, note int"))
    assert_rows_equal(
        site.run("json", schema="id bigint").select("id", "note"), [(1, "x"), (2, None)]
    )


def test_declared_schema_ignores_new_columns_by_default(site):
    site.lines("a.json", '{"id": 1, "note": "x"}')
    assert site.run("json", schema="id int").columns[-2:] == ["id", "source_file"]


@pytest.mark.parametrize(
    ("partition", "folder"),
    [
        ({"type": "year"}, "_ingested_year=2026"),
        ({"type": "year_month"}, "_ingested_year_month=2026-01"),
        ({"type": "column", "column": "channel"}, "channel=ios"),
    ],
)
def test_writes_to_configured_partition(site, partition, folder):
    site.lines("a.json", '{"channel": "ios", "event_ts": "1999-01-01T00:00:00"}')
    ingestor = site.ingestor(clock=lambda: at("2026-01-01"))
    ingestor.run(flow("json", {"partition": partition}))
    assert ingestor.namespace.table("raw").folder.glob("*=*") == [folder]
    assert_rows_equal(
        ingestor.read("raw").select("_ingested_at", "channel"),
        [(at("2026-01-01"), "ios")],
    )


@pytest.mark.parametrize(
    ("managed", "table_type"), [(True, "MANAGED"), (False, "EXTERNAL")]
)
def test_managed_flag_determines_table_type(spark, site, managed, table_type):
    site.ingestor(managed=managed).run(flow("json", schema="id int"))
    assert (
        spark.catalog.getTable(site.lake.bronze.table("raw").identifier).tableType
        == table_type
    )
    assert spark.catalog.currentDatabase() == "default"


@pytest.mark.parametrize(("trigger", "batches"), [("once", 1), ("availableNow", 3)])
def test_once_and_available_now_triggers_process_all_files(site, trigger, batches):
    for file_number in range(3):
        site.lines(f"{file_number}.json", json.dumps({"id": file_number}))
    sink = {"trigger": {"type": trigger, "value": True}}
    bronze_df = site.run(
        "json", sink, schema="id int", options={"maxFilesPerTrigger": 1}
    )
    assert (bronze_df.count(), bronze_df.select("_ingested_at").distinct().count()) == (
        3,
        batches,
    )


def test_processing_time_trigger_ingests_files_as_they_arrive(spark, site):
    ingestor = site.ingestor()
    sink = {"trigger": {"type": "processingTime", "value": "100 milliseconds"}}
    (running_flow,) = ingestor.start(flow("json", sink, path="*.json", schema="id int"))
    try:
        for file_number in (1, 2):
            site.lines("upload", json.dumps({"id": file_number}))
            (site.folder / "upload").rename(site.folder / f"{file_number}.json")
            running_flow.catch_up()
            assert ingestor.read("raw").count() == file_number
    finally:
        outcome = running_flow.stop()
    assert outcome.status == "finished" and not spark.streams.active


def test_failed_flow_does_not_stop_other_flows(site):
    site.lines("a.json", '{"id": 1, "note": "x"}')
    strict_flow = flow(
        "json",
        {"name": "strict"},
        schema="id int",
        schemaEvolutionMode="failOnNewColumns",
    )
    ingestor = site.ingestor()
    with pytest.raises(FlowsFailed) as exc_info:
        ingestor.run([strict_flow, flow("json")])
    report_df = ingestor.report(exc_info.value.outcomes).selectExpr(
        "flow", "status", "row_count", "error_text IS NULL"
    )
    assert_rows_equal(
        report_df, [("strict", "failed", 0, False), ("raw", "finished", 1, True)]
    )


def test_invalid_schema_prevents_all_flows_from_starting(site):
    with pytest.raises(SpecError, match="flow typo"):
        site.ingestor().run(
            [flow("json"), flow("json", {"name": "typo"}, schema="id itn")]
        )
    assert not site.lake.bronze.table("raw").exists()


def test_empty_spec_is_noop(site):
    assert site.ingestor().run([]) == []


def test_file_audit_detects_changed_removed_and_unread_files(site):
    for name in ("kept.json", "grown.json", "gone.json", "stray.tmp"):
        site.lines(name, '{"id": 1}')
    site.run("json", path="*.json")
    site.lines("grown.json", '{"id": 1}', '{"id": 2}')
    (site.folder / "gone.json").unlink()
    assert_rows_equal(
        compute_file_coverage(site.ingestor(), ["raw"]),
        [
            ("kept.json", "stored", 10, "raw", 1),
            ("grown.json", "changed", 20, "raw", 1),
            ("gone.json", "removed", None, "raw", 1),
            ("stray.tmp", "unread", 10, None, 0),
        ],
    )

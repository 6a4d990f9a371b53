import json
from dataclasses import asdict

import pytest

from furrowlake import SpecError, load_spec, parse_spec
from furrowlake.ingest.ingestor import secret_from_environment
from furrowlake.ingest.spec import (
    PACKAGED_SPECS,
    SchemaEvolutionMode,
    load_packaged_spec,
)

FILE_SOURCE = {"format": "csv", "path": "customers_*.csv"}
KAFKA_SOURCE = {
    "format": "kafka",
    "messages": "json",
    "schema": "id string",
    "topic": "orders",
}
# The endpoint, secret name and all passwords below are dummy test values.
CONNECTION = {
    "bootstrap_servers": "broker.invalid:9093",
    "password": {"scope": "shop", "key": "login"},
}


def flow(source: dict = FILE_SOURCE, **sink) -> dict:
    return {"source": source, "sink": {"name": "raw", **sink}}


def test_single_flow_parses_to_list_with_defaults():
    (parsed,) = parse_spec(flow())
    assert (parsed.source.format, parsed.source.options, parsed.sink.partition) == (
        "csv",
        {},
        None,
    )
    assert parsed.sink.schedule.arguments == {"availableNow": True}


def test_preserves_flow_order():
    assert [
        parsed.sink.name for parsed in parse_spec([flow(name="b"), flow(name="a")])
    ] == ["b", "a"]


def test_rejects_string_spec():
    with pytest.raises(TypeError):
        parse_spec("flows.json")


def test_declared_schema_is_fixed_and_inferred_schema_evolves():
    declared, inferred = parse_spec(
        [flow({**FILE_SOURCE, "schema": "id int"}), flow(name="other")]
    )
    assert (declared.source.evolution, inferred.source.evolution) == (
        SchemaEvolutionMode.IGNORE,
        SchemaEvolutionMode.ADD,
    )


def test_parses_boolean_flags_from_strings():
    (parsed,) = parse_spec(
        flow(
            {**FILE_SOURCE, "schema_location": "True"},
            trigger={"type": "once", "value": "True"},
        )
    )
    assert parsed.source.schema_location is True
    assert parsed.sink.schedule.arguments == {"once": True}


@pytest.mark.parametrize(
    "key",
    [
        "topic_pattern",
        "pattern",
        "topicPattern",
        "subscribe_pattern",
        "subscribePattern",
    ],
)
def test_accepts_topic_pattern_aliases(key):
    (parsed,) = parse_spec(
        flow(
            {
                "format": "event-hubs",
                "message": "json",
                "schema_": "id string",
                key: "s-.*",
            }
        )
    )
    assert parsed.source.broker_options(secret_from_environment) == {
        "subscribepattern": "s-.*"
    }


def test_topic_takes_precedence_over_pattern():
    (parsed,) = parse_spec(flow({**KAFKA_SOURCE, "pattern": ".*"}))
    assert parsed.source.broker_options(secret_from_environment) == {
        "subscribe": "orders"
    }


@pytest.mark.parametrize(
    ("spec", "reason"),
    [
        (flow({**FILE_SOURCE, "colour": "red"}), "unknown keys"),
        (flow({**FILE_SOURCE, "format": "xml"}), "must be one of"),
        (flow({"format": "csv"}), "missing keys"),
        (flow({**FILE_SOURCE, "path": None}), "path"),
        (
            flow({**FILE_SOURCE, "schema": "id int", "schemaHints": "id long"}),
            "excludes",
        ),
        (flow({**FILE_SOURCE, "schema": "id int", "schemaLocation": True}), "excludes"),
        (
            flow({**FILE_SOURCE, "schemaHints": "id int", "schema_hints": "id long"}),
            "two spellings",
        ),
        (flow({**FILE_SOURCE, "schemaEvolutionMode": "guess"}), "must be one of"),
        (
            flow({**FILE_SOURCE, "format": "binaryFile", "schema": "id int"}),
            "fixed schema",
        ),
        (flow({**KAFKA_SOURCE, "topic": None}), "topic or a topic pattern"),
        (
            flow(
                {
                    **KAFKA_SOURCE,
                    "connection": {**CONNECTION, "password": "in-plain-sight"},
                }
            ),
            "must be an object",
        ),
        (flow(partition={"type": "column"}), "a column belongs"),
        (flow(partition={"type": "year", "column": "id"}), "a column belongs"),
        (flow(partition={"type": "year_month", "column": "id"}), "a column belongs"),
        (flow(trigger={"type": "once", "value": False}), "must be true"),
        (
            flow(trigger={"type": "processingTime", "value": True}),
            "must be an interval",
        ),
        (
            flow(trigger={"type": "continuous", "value": "1 second"}),
            "only from topic to topic",
        ),
        (
            flow(KAFKA_SOURCE, trigger={"type": "realTime", "value": "5 seconds"}),
            "only from topic to topic",
        ),
        (flow(topic="copies"), "only messages can be relayed"),
        (flow(name="../elsewhere"), "letters, digits and underscores"),
        ([flow(name="raw"), flow(name="RAW")], "share a checkpoint"),
    ],
)
def test_rejects_invalid_spec(spec, reason):
    with pytest.raises(SpecError, match=reason):
        parse_spec(spec)


def test_password_is_resolved_lazily_and_options_override_connection():
    source = {
        **KAFKA_SOURCE,
        "connection": CONNECTION,
        "options": {"kafka.security.protocol": "SASL_PLAINTEXT"},
    }
    (parsed,) = parse_spec(flow(source))
    options = parsed.source.broker_options(lambda scope, key: f'{scope}"{key}')
    assert options["kafka.bootstrap.servers"] == "broker.invalid:9093"
    assert options["kafka.security.protocol"] == "SASL_PLAINTEXT"
    assert options["kafka.sasl.mechanism"] == "PLAIN"
    assert options["kafka.sasl.jaas.config"].endswith(
        r'username="$ConnectionString" password="shop\"login";'
    )
    assert 'shop"login' not in f"{parsed} {asdict(parsed)}"


def test_reads_secrets_from_environment_by_default(monkeypatch):
    monkeypatch.setenv("SHOP_BROKER_LOGIN", "made-up")
    assert secret_from_environment("shop", "broker-login") == "made-up"
    with pytest.raises(LookupError, match="SHOP_OTHER"):
        secret_from_environment("shop", "other")


@pytest.mark.parametrize(
    "name", sorted(file.name.removesuffix(".json") for file in PACKAGED_SPECS.iterdir())
)
def test_packaged_specs_are_valid(name):
    assert load_packaged_spec(name)


def test_loads_spec_file_and_rejects_malformed_json(spark, tmp_path):
    (tmp_path / "good.json").write_text(json.dumps([flow()]))
    (tmp_path / "bad.json").write_text("[{")
    assert load_spec(spark, str(tmp_path / "good.json")) == parse_spec(flow())
    with pytest.raises(SpecError, match="no JSON spec"):
        load_spec(spark, str(tmp_path / "bad.json"))

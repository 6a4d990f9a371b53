"""The ingestion spec: a JSON list of flows, each with a source and a target bronze table.

Every section is a self-validating frozen dataclass, so a spec built in code follows the same rules as one loaded from
a file. A key may be written as the field's name, in camel case, or as one of the field's aliases.
"""

import json
import posixpath
import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import MISSING, dataclass, field, fields
from enum import StrEnum
from functools import partial
from importlib.resources import files

from pyspark.sql import SparkSession

from furrowlake.sources.files import FILE_FORMATS
from furrowlake.storage.folders import Folder

PACKAGED_SPECS = files(__package__) / "specs"

TOPIC_FORMATS = ("kafka", "event-hubs")
DRAINING_TRIGGERS = ("once", "availableNow")
BATCHLESS_TRIGGERS = ("continuous", "realTime")

SecretLookup = Callable[[str, str], str]


class SpecError(ValueError):
    """Raised for an invalid spec, before any flow is started."""


class SchemaEvolutionMode(StrEnum):
    """How a flow handles schema drift in its input files."""

    ADD = "addNewColumns"
    WIDEN = "addNewColumnsWithTypeWidening"
    RESCUE = "rescue"
    FAIL = "failOnNewColumns"
    IGNORE = "none"


def _require(condition: object, message: str) -> None:
    if not condition:
        raise SpecError(message)


def _parse_string(value: object) -> str:
    _require(isinstance(value, str) and value, "must be a non-empty string")
    return value


def _parse_string_or_json(value: object) -> str:
    return json.dumps(value) if isinstance(value, Mapping) else _parse_string(value)


def _parse_bool(value: object) -> bool:
    _require(str(value).lower() in ("true", "false"), "must be true or false")
    return str(value).lower() == "true"


def _one_of(*choices: str) -> Callable[[object], str]:
    def parse_choice(value: object) -> str:
        _require(
            value in choices, f"must be one of {', '.join(choices)}, not {value!r}"
        )
        return choices[choices.index(value)]

    return parse_choice


def _options(value: object) -> dict[str, str]:
    """Normalize options to lowercase keys and string values, since Spark option names are case-insensitive."""
    _require(isinstance(value, Mapping), "must be an object")
    return {
        k.lower(): v if isinstance(v, str) else json.dumps(v) for k, v in value.items()
    }


def _key(read: Callable, *aliases: str, **default):
    return field(metadata={"read": read, "aliases": aliases}, **default)


class _SpecSection:
    """Base class that parses and validates each field with the parser passed to ``_key``, then calls ``check``."""

    def __post_init__(self):
        for spec_field in fields(self):
            value = getattr(self, spec_field.name)
            if value is None and spec_field.default is None:
                continue
            try:
                object.__setattr__(
                    self, spec_field.name, spec_field.metadata["read"](value)
                )
            except SpecError as error:
                raise SpecError(f"{spec_field.name}: {error}") from None
        self.check()

    def check(self) -> None:
        """Validate cross-field constraints."""

    @classmethod
    def parse(cls, block: object):
        """Build the section from a JSON object, rejecting unknown, duplicate and missing keys."""
        if isinstance(block, cls):
            return block
        _require(isinstance(block, Mapping), "must be an object")
        alias_to_field = {}
        for f in fields(cls):
            camel_case = re.sub(r"_([a-z])", lambda match: match[1].upper(), f.name)
            alias_to_field.update(
                dict.fromkeys((f.name, camel_case, *f.metadata["aliases"]), f.name)
            )
        _require(
            block.keys() <= alias_to_field.keys(),
            f"unknown keys {sorted(block.keys() - alias_to_field.keys())}",
        )
        values = {alias_to_field[alias]: value for alias, value in block.items()}
        _require(len(values) == len(block), "a key is given under two spellings")
        required = {
            f.name
            for f in fields(cls)
            if f.default is MISSING and f.default_factory is MISSING
        }
        _require(
            required <= values.keys(),
            f"missing keys {sorted(required - values.keys())}",
        )
        return cls(**values)


_optional = partial(_key, default=None)


@dataclass(frozen=True)
class FileSource(_SpecSection):
    """A source that reads files matching ``path``, a glob relative to the landing folder."""

    format: str = _key(_one_of(*FILE_FORMATS))
    path: str = _key(_parse_string)
    options: Mapping[str, str] = _key(_options, default_factory=dict)
    schema: str | None = _optional(_parse_string, "schema_")
    schema_hints: str | None = _optional(_parse_string)
    schema_evolution_mode: SchemaEvolutionMode | None = _optional(
        _one_of(*SchemaEvolutionMode)
    )
    # Inferred schemas are always persisted; this key only documents the intent.
    schema_location: bool = _key(_parse_bool, default=False)

    def check(self) -> None:
        uses_inference = self.schema_hints or self.schema_location
        _require(
            not (self.schema and uses_inference),
            "a declared schema excludes schema hints and a schema location",
        )
        customizes_schema = (
            self.schema
            or self.schema_hints
            or self.schema_evolution_mode == SchemaEvolutionMode.RESCUE
        )
        _require(
            not (self.format == "binaryFile" and customizes_schema),
            "binary files have a fixed schema",
        )

    @property
    def evolution(self) -> SchemaEvolutionMode:
        """The effective evolution mode. Defaults to ``IGNORE`` for declared schemas and ``ADD`` for inferred ones."""
        return self.schema_evolution_mode or (
            SchemaEvolutionMode.IGNORE if self.schema else SchemaEvolutionMode.ADD
        )


@dataclass(frozen=True)
class Secret(_SpecSection):
    """A reference to a stored secret. A spec never contains the password itself."""

    scope: str = _key(_parse_string)
    key: str = _key(_parse_string)


@dataclass(frozen=True)
class Connection(_SpecSection):
    """A SASL-authenticated endpoint. The default username is for connection string authentication."""

    bootstrap_servers: str = _key(_parse_string, "servers")
    password: Secret = _key(Secret.parse, "pass")
    username: str = _key(_parse_string, default="$ConnectionString")
    security_protocol: str = _key(_parse_string, "protocol", default="SASL_SSL")
    sasl_mechanism: str = _key(_parse_string, "sasl", default="PLAIN")

    def broker_options(self, secrets: SecretLookup) -> dict[str, str]:
        """Build the Kafka options for Spark. They contain the plaintext password, so never log or persist them."""
        module_prefix = (
            "scram.Scram" if self.sasl_mechanism.startswith("SCRAM") else "plain.Plain"
        )
        username, password = (
            json.dumps(credential, ensure_ascii=False)
            for credential in (
                self.username,
                secrets(self.password.scope, self.password.key),
            )
        )
        login_module = f"org.apache.kafka.common.security.{module_prefix}LoginModule"
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.security.protocol": self.security_protocol,
            "kafka.sasl.mechanism": self.sasl_mechanism,
            "kafka.sasl.jaas.config": f"{login_module} required username={username} password={password};",
        }


@dataclass(frozen=True)
class TopicSource(_SpecSection):
    """A source that subscribes to ``topic`` or, if that is unset, to all topics that fully match ``topic_pattern``.

    ``schema`` is DDL for JSON payloads, or an Avro schema (string or object) for Avro payloads. In the ``kafka``
    format, Avro payloads start with a five-byte schema ID prefix; in ``event-hubs`` they are unframed.
    """

    format: str = _key(_one_of(*TOPIC_FORMATS))
    messages: str = _key(_one_of("json", "avro"), "message")
    schema: str = _key(_parse_string_or_json, "schema_")
    topic: str | None = _optional(_parse_string, "subscribe")
    topic_pattern: str | None = _optional(
        _parse_string, "pattern", "subscribe_pattern", "subscribePattern"
    )
    connection: Connection | None = _optional(Connection.parse)
    options: Mapping[str, str] = _key(_options, default_factory=dict)

    def check(self) -> None:
        _require(
            self.topic or self.topic_pattern,
            "a message source needs a topic or a topic pattern",
        )

    @property
    def framed(self) -> bool:
        """Whether payloads start with a schema ID prefix."""
        return self.format == "kafka" and self.messages == "avro"

    def broker_options(self, secrets: SecretLookup) -> dict[str, str]:
        """Build the Kafka connection and subscription options. The source's ``options`` take precedence."""
        connection = self.connection.broker_options(secrets) if self.connection else {}
        subscription = (
            {"subscribe": self.topic}
            if self.topic
            else {"subscribepattern": self.topic_pattern}
        )
        return {**connection, **subscription, **self.options}


@dataclass(frozen=True)
class Trigger(_SpecSection):
    """A streaming trigger. ``once`` and ``availableNow`` take ``true``; others take an interval like ``"10 seconds"``."""

    type: str = _key(_one_of(*DRAINING_TRIGGERS, "processingTime", *BATCHLESS_TRIGGERS))
    value: bool | str = _key(lambda value: value)

    def check(self) -> None:
        if self.type in DRAINING_TRIGGERS:
            _require(
                str(self.value).lower() == "true",
                f"the value of {self.type} must be true",
            )
        else:
            _require(
                re.search(r"\d\s+[a-zA-Z]", str(self.value)),
                f"the value of {self.type} must be an interval",
            )

    @property
    def arguments(self) -> dict[str, object]:
        """Keyword arguments for ``DataStreamWriter.trigger``."""
        return {self.type: self.type in DRAINING_TRIGGERS or self.value}


@dataclass(frozen=True)
class Partition(_SpecSection):
    """Partitioning by a data column, or by the year or month of ingestion."""

    type: str = _key(_one_of("column", "year", "year_month"))
    column: str | None = _optional(_parse_string)

    def check(self) -> None:
        _require(
            (self.type == "column") == bool(self.column),
            "a column belongs with, and only with, the type column",
        )

    @property
    def name(self) -> str:
        return self.column or f"_ingested_{self.type}"


@dataclass(frozen=True)
class Sink(_SpecSection):
    """The target bronze table ``name``. If ``topic`` is set, decoded messages are relayed there as JSON instead."""

    name: str = _key(_parse_string)
    trigger: Trigger | None = _optional(Trigger.parse)
    partition: Partition | None = _optional(Partition.parse)
    topic: str | None = _optional(_parse_string)

    def check(self) -> None:
        _require(
            re.fullmatch(r"\w+", self.name, re.ASCII),
            "a name may hold only letters, digits and underscores",
        )
        _require(not (self.topic and self.partition), "only a table can be partitioned")

    @property
    def partition_column(self) -> str | None:
        return self.partition.name if self.partition else None

    @property
    def schedule(self) -> Trigger:
        """The effective trigger. Defaults to ``availableNow``, which processes all available data and stops."""
        return self.trigger or Trigger("availableNow", True)


def _source(block: object) -> FileSource | TopicSource:
    if isinstance(block, FileSource | TopicSource):
        return block
    _require(isinstance(block, Mapping), "must be an object")
    source_format = _one_of(*FILE_FORMATS, *TOPIC_FORMATS)(block.get("format"))
    return (TopicSource if source_format in TOPIC_FORMATS else FileSource).parse(block)


@dataclass(frozen=True)
class FlowSpec(_SpecSection):
    """The source and sink configuration of a single flow."""

    source: FileSource | TopicSource = _key(_source)
    sink: Sink = _key(Sink.parse)

    def check(self) -> None:
        _require(
            isinstance(self.source, TopicSource) or not self.sink.topic,
            "only messages can be relayed",
        )
        _require(
            self.sink.topic or self.sink.schedule.type not in BATCHLESS_TRIGGERS,
            f"the trigger {self.sink.schedule.type} works only from topic to topic, because files are found and"
            " written in batches; use processingTime instead",
        )


Spec = Mapping | FlowSpec | Sequence[Mapping | FlowSpec]


def parse_spec(spec: Spec) -> list[FlowSpec]:
    """Parse and validate a single flow or a list of flows, preserving their order."""
    if isinstance(spec, Mapping | FlowSpec):
        spec = [spec]
    if not isinstance(spec, list | tuple):
        raise TypeError(
            f"A spec is a flow or a list of flows, not {type(spec).__name__}."
        )
    flows = []
    for flow_number, block in enumerate(spec, start=1):
        try:
            flows.append(FlowSpec.parse(block))
        except SpecError as error:
            raise SpecError(f"flow {flow_number}: {error}") from None
    duplicate_names = [
        name
        for name, count in Counter(flow.sink.name.lower() for flow in flows).items()
        if count > 1
    ]
    _require(
        not duplicate_names,
        f"flows would share a checkpoint under the sink names {duplicate_names}",
    )
    return flows


def _parse_spec_json(text: str) -> list[FlowSpec]:
    try:
        return parse_spec(json.loads(text))
    except (json.JSONDecodeError, TypeError) as error:
        raise SpecError(f"the file holds no JSON spec: {error}") from error


def load_spec(spark: SparkSession, path: str) -> list[FlowSpec]:
    """Load and validate a spec file from any file system that Spark can access."""
    folder, file_name = posixpath.split(path)
    return _parse_spec_json(Folder(spark, folder or ".").read_text(file_name))


def load_packaged_spec(name: str) -> list[FlowSpec]:
    """Load a spec from ``PACKAGED_SPECS`` by name."""
    return _parse_spec_json(
        (PACKAGED_SPECS / f"{name}.json").read_text(encoding="utf-8")
    )


def load_packaged_flow(spec_name: str, sink_name: str) -> FlowSpec:
    """Load a single flow from a packaged spec by its sink name."""
    return {flow.sink.name: flow for flow in load_packaged_spec(spec_name)}[sink_name]

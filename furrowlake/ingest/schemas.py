"""Schema inference, persistence and evolution for file flows."""

import json
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from furrowlake.functions.casts import widens_to
from furrowlake.ingest.spec import SchemaEvolutionMode, FileSource
from furrowlake.operators.json_rows import TooManyColumnsError
from furrowlake.sources.files import BINARY_SCHEMA, FileBatch
from furrowlake.storage.folders import Folder
from furrowlake.storage.tables import UNRESOLVED_TYPE_METADATA


class SchemaDriftError(RuntimeError):
    """Raised when files no longer match a flow's schema. The batch is not written and is retried on the next run."""


class NewColumnsError(SchemaDriftError):
    """Raised when files contain undeclared columns. ``columns`` holds them, sorted by name, with inferred types."""

    def __init__(self, columns: StructType):
        super().__init__(
            f"Files have new columns. Declare them to resume: {columns.toDDL()}"
        )
        self.columns = columns


@dataclass(frozen=True)
class _TypeMerger:
    """Merges the ``current`` type with the type ``seen`` in incoming files.

    In ``textual`` formats, a string column accepts any value. Numeric types are widened only if ``widen`` is set.
    Any other conflict raises ``SchemaDriftError`` if ``strict`` is set, and otherwise resolves to the current type.
    """

    textual: bool
    widen: bool
    strict: bool

    def __call__(self, current: DataType, seen: DataType, path: str = "") -> DataType:
        match current, seen:
            case NullType(), _:
                return seen
            case _, NullType():
                return current
            case StructType(), StructType():
                field_types = {field.name: field.dataType for field in current}
                for field in seen:
                    existing_type = field_types.get(field.name, NullType())
                    field_types[field.name] = self(
                        existing_type, field.dataType, f"{path}.{field.name}"
                    )
                return StructType(
                    [StructField(*field) for field in field_types.items()]
                )
            case ArrayType(), ArrayType():
                return ArrayType(self(current.elementType, seen.elementType, path))
            case (StringType(), _) | (DoubleType(), IntegralType()) if self.textual:
                return current
            # An object that has always been empty is inferred as a map.
            case (MapType(), StructType()) | (StructType(), MapType()) if self.textual:
                return current
        if widens_to(seen, current):
            return current
        if self.widen and widens_to(current, seen):
            return seen
        if self.strict:
            raise SchemaDriftError(
                f"Column {path[1:]} is {current.simpleString()}, but files have {seen.simpleString()}."
            )
        return current


def _resolve_null_types(data_type: DataType) -> DataType:
    """Recursively replace ``NullType`` with ``StringType``, which can hold any future value."""
    match data_type:
        case NullType():
            return StringType()
        case StructType():
            return StructType(
                [
                    StructField(field.name, _resolve_null_types(field.dataType))
                    for field in data_type
                ]
            )
        case ArrayType():
            return ArrayType(_resolve_null_types(data_type.elementType))
    return data_type


def _drop_nested_null_fields(data_type: DataType) -> DataType:
    """Like ``_resolve_null_types``, but omit all-null nested fields until their first non-null value arrives."""
    match data_type:
        case StructType():
            fields = [
                field for field in data_type if field.dataType != NullType()
            ] or data_type
            return StructType(
                [
                    StructField(field.name, _drop_nested_null_fields(field.dataType))
                    for field in fields
                ]
            )
        case ArrayType():
            return ArrayType(_drop_nested_null_fields(data_type.elementType))
    return _resolve_null_types(data_type)


def type_kind(data_type: DataType) -> str:
    """Return the top-level type name. A map (an object whose fields are not yet known) is reported as a struct."""
    return (
        "struct"
        if isinstance(data_type, MapType)
        else _resolve_null_types(data_type).simpleString().partition("<")[0]
    )


def load_latest_schema(folder: Folder) -> StructType | None:
    """Load the latest schema version from a flow's schema folder, or return ``None`` if there is none."""
    versions = folder.glob("*.json")
    return (
        StructType.fromJson(json.loads(folder.read_text(versions[-1])))
        if versions
        else None
    )


class SchemaTracker:
    """Tracks a flow's current ``schema``, persisting each change as a new numbered version in ``folder``.

    Declared and hinted columns keep their type, and incompatible values become null or are rescued. An inferred
    column gets a type compatible with all files available when its first non-null value arrives. Until then its type
    is unresolved, unless it is the ``partition_column``, which must be written from the first batch.
    """

    def __init__(
        self, source: FileSource, folder: Folder, partition_column: str | None = None
    ):
        self._partition_column = partition_column
        self._mode = source.evolution
        self._folder = folder
        declared_ddl = BINARY_SCHEMA if source.format == "binaryFile" else source.schema
        pinned_ddl = declared_ddl or source.schema_hints
        self._pinned = (
            _resolve_null_types(StructType.fromDDL(pinned_ddl))
            if pinned_ddl
            else StructType()
        )
        self._hinted = self._pinned.names if source.schema_hints else []
        self._grows = self._mode in (SchemaEvolutionMode.ADD, SchemaEvolutionMode.WIDEN)
        stored_schema = (
            load_latest_schema(folder) if self._grows or not declared_ddl else None
        )
        self._established = bool(declared_ddl or stored_schema)
        self.schema = StructType(
            list({f.name: f for f in [*(stored_schema or []), *self._pinned]}.values())
        )

    @property
    def listed(self) -> StructType:
        """The table schema. Columns with unresolved types are listed as strings and omitted from the data files."""
        return StructType(
            [
                (
                    StructField(f.name, StringType(), metadata=UNRESOLVED_TYPE_METADATA)
                    if f.dataType == NullType()
                    else f
                )
                for f in self.schema
            ]
        )

    def admit(self, batch: FileBatch, get_backlog: Callable[[], FileBatch]) -> bool:
        """Evolve the schema for a batch and return whether it changed.

        If the batch may contain only some of the pending files, the full backlog is inspected before any change, so
        the schema does not depend on the batch size. Raises ``SchemaDriftError`` if the mode forbids the change.
        """
        if self._established and not self._grows:
            if self._mode == SchemaEvolutionMode.FAIL:
                self._refuse_new_columns(batch)
            return False
        evolved_schema = self._evolved(batch)
        if batch.may_be_partial and (
            evolved_schema != self.schema or not self._established
        ):
            batch = get_backlog()
            evolved_schema = self._evolved(batch)
        if evolved_schema == self.schema and (
            self._established or not any(batch.schemas())
        ):
            return False
        self._folder.create_text(
            f"{len(self._folder.glob('*.json')):06d}.json", evolved_schema.json()
        )
        self.schema, self._established = evolved_schema, True
        return True

    def _refuse_new_columns(self, batch: FileBatch) -> None:
        try:
            file_schemas = batch.schemas(ignored=self.schema.names)
        except TooManyColumnsError as error:
            file_schemas = [error.first]
        if new_fields := {
            field.name: field for schema in file_schemas for field in schema
        }:
            raise NewColumnsError(
                _resolve_null_types(
                    StructType([new_fields[name] for name in sorted(new_fields)])
                )
            )

    def _evolved(self, batch: FileBatch) -> StructType:
        # A typed file format can still widen a declared column or conflict with it.
        file_schemas = batch.schemas(
            ignored=self._pinned.names if batch.textual else self._hinted
        )
        merger = _TypeMerger(
            textual=batch.textual,
            widen=self._mode == SchemaEvolutionMode.WIDEN,
            strict=self._grows,
        )
        merged = merger(
            self.schema, reduce(replace(merger, widen=True), file_schemas, StructType())
        )
        if not self._grows:
            return _resolve_null_types(merged)
        unresolved = {f.name for f in merged if f.dataType == NullType()} - {
            self._partition_column
        }
        return StructType(
            [
                (
                    f
                    if f.name in unresolved
                    else StructField(f.name, _drop_nested_null_fields(f.dataType))
                )
                for f in merged
            ]
        )

"""Micro-batch readers for landed CSV, JSON, Avro, Parquet and binary files.

A stream's schema is fixed at startup, but landed files are subject to schema drift. The stream therefore carries only
raw lines or file paths. Schemas are inferred per batch, and the batch is then read with the schema the flow resolves.
"""

import json
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.accumulators import Accumulator, AddingAccumulatorParam
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    decode,
    explode,
    from_json,
    least,
    lit,
    regexp_replace,
    replace,
    sequence,
    struct,
    substr,
    to_json,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from furrowlake.functions.avro import has_spark_avro
from furrowlake.functions.avro_records import (
    DECODING_ERRORS,
    compile_schema,
    read_blocks,
)
from furrowlake.functions.casts import convert, read_text, same_type
from furrowlake.functions.columns import column
from furrowlake.functions.json_objects import JsonReader
from furrowlake.operators.json_rows import MAX_COLUMNS, infer_schema, expand_json_fields
from furrowlake.session import batched_file_listings, run_concurrently
from furrowlake.sources.file_heads import (
    iter_avro_blocks,
    avro_layout,
    header_line,
    parquet_layout,
)
from furrowlake.storage.folders import escape_glob
from furrowlake.storage.tables import MAX_FILE_AGE_OPTIONS

LINEAGE_TYPES = {
    "_file_path": "string",
    "_file_name": "string",
    "_file_size": "bigint",
    "_file_block_start": "bigint",
    "_file_block_length": "bigint",
    "_file_modification_time": "timestamp",
}
BINARY_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Caps the file paths collected per batch. A larger backlog is split across batches, with the same result.
FILES_PER_BATCH = 100_000
AVRO_RANGE_BYTES = 8 << 20

BATCH_LIMIT_OPTIONS = frozenset({"maxfilespertrigger", "maxbytespertrigger"})

_DOCUMENT_COLUMN = "_json_document"

Options = Mapping[str, str]
Reader = DataFrameReader | DataStreamReader


class CorruptFilesError(OSError):
    """Raised for unreadable landed files. Set ``ignoreCorruptFiles`` on the reader to report them instead."""


def _lineage_columns(names: Collection[str] = LINEAGE_TYPES) -> list[Column]:
    return [col("_metadata")[name.removeprefix("_")].alias(name) for name in names]


def _configure_reader(reader: Reader, options: Options) -> Reader:
    return reader.options(**MAX_FILE_AGE_OPTIONS, recursiveFileLookup=True).options(
        **options
    )


def _is_option_enabled(options: Options, name: str) -> bool:
    return options.get(name, "").lower() == "true"


def _drop_fields(schema: StructType, names: Collection[str]) -> StructType:
    return StructType([field for field in schema if field.name not in names])


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lineage columns of every non-empty file under ``folder``, without opening any file."""
    with batched_file_listings(spark):
        return spark.read.load(
            escape_glob(folder), "binaryFile", recursiveFileLookup=True
        ).select(*_lineage_columns())


def relative_landing_path(landing: str) -> Column:
    """Return a bronze row's URL-decoded source path relative to ``landing``, which must be fully qualified."""
    path = url_decode(replace("_file_path", lit("+"), lit("%2B")))
    without_scheme = regexp_replace(path, r"^[^/]*/+", "")
    return substr(without_scheme, lit(len(landing.partition("/")[2].lstrip("/")) + 2))


class FileBatch(ABC):
    """The files in one micro-batch. Option keys must be lowercase."""

    # Whether the format is text-based, so that any value can be read into a string column.
    textual = False
    lineage = LINEAGE_TYPES

    def __init__(self, batch: DataFrame, options: Options):
        self.batch = batch
        self.options = options

    @staticmethod
    @abstractmethod
    def select(reader: Reader, pattern: str, options: Options) -> DataFrame:
        """Load the matching files as the streaming or batch DataFrame that this class takes as input."""

    @property
    def may_be_partial(self) -> bool:
        """Whether a batch size limit may have deferred pending files to later batches."""
        return not BATCH_LIMIT_OPTIONS.isdisjoint(self.options)

    @property
    def damaged(self) -> list[str]:
        """Corrupt files that were fully or partly skipped, with reasons. Complete only after the rows are written."""
        return []

    def backlog(self, pattern: str) -> "FileBatch":
        """Return a batch of all matching files, for schema inference."""
        return type(self)(
            self.select(self.batch.sparkSession.read, pattern, self.options),
            self.options,
        )

    @abstractmethod
    def schemas(self, ignored: Collection[str] = ()) -> list[StructType]:
        """Return the schemas found in the files, most common first, excluding the ``ignored`` columns."""

    @abstractmethod
    def rows(self, schema: StructType, rescue: bool) -> DataFrame | None:
        """Return the lineage, ``schema`` and optional rescued data columns, or None if no file is readable."""


class JsonBatch(FileBatch):
    """Reads JSON Lines or, with the ``multiLine`` option, one object or one array of objects per file."""

    textual = True

    @staticmethod
    def select(reader: Reader, pattern: str, options: Options) -> DataFrame:
        multiline = _is_option_enabled(options, "multiline")
        text = col("value")
        if "encoding" in options:
            text = decode(text.cast("binary"), options["encoding"])
        if multiline:
            text = explode(coalesce(from_json(text, "array<string>"), array(text)))
        df = _configure_reader(reader, options).text(pattern, wholetext=multiline)
        return df.select(*_lineage_columns(), text.alias(_DOCUMENT_COLUMN)).filter(
            col(_DOCUMENT_COLUMN).rlike(r"(?U)\S")
        )

    def schemas(self, ignored: Collection[str] = ()) -> list[StructType]:
        max_columns = int(self.options.get("maxcolumns", MAX_COLUMNS))
        return [
            infer_schema(
                self.batch,
                _DOCUMENT_COLUMN,
                JsonReader(self.options),
                ignored,
                max_columns,
            )
        ]

    def rows(self, schema: StructType, rescue: bool) -> DataFrame:
        return expand_json_fields(
            self.batch, _DOCUMENT_COLUMN, schema, rescue, JsonReader(self.options)
        ).drop(_DOCUMENT_COLUMN)


class BinaryBatch(FileBatch):
    """Reads binary files as one row each, always with ``BINARY_SCHEMA``. Spark skips empty files."""

    @staticmethod
    def select(reader: Reader, pattern: str, options: Options) -> DataFrame:
        return (
            _configure_reader(reader, options)
            .load(pattern, "binaryFile", BINARY_SCHEMA)
            .select(*_lineage_columns(), "*")
        )

    def schemas(self, ignored: Collection[str] = ()) -> list[StructType]:
        return [_drop_fields(StructType.fromDDL(BINARY_SCHEMA), ignored)]

    def rows(self, schema: StructType, rescue: bool) -> DataFrame:
        return self.batch


@dataclass(frozen=True)
class _FileScan:
    """A scan of files that share a layout. Columns are aliased by position because Spark is case-insensitive."""

    rows: DataFrame
    schema: StructType

    @classmethod
    def of(
        cls,
        df: DataFrame,
        lineage: Sequence[Column | str],
        values: Sequence[Column],
        names: Sequence[str],
    ):
        aliased_df = df.select(
            *lineage, *(value.alias(f"_value_{i}") for i, value in enumerate(values))
        )
        fields = zip(names, aliased_df.schema.fields[len(lineage) :], strict=True)
        return cls(
            aliased_df,
            StructType([StructField(name, field.dataType) for name, field in fields]),
        )

    def __getitem__(self, name: str) -> Column:
        return col(f"_value_{self.schema.names.index(name)}")


class SelfDescribingBatch(FileBatch):
    """Base class for formats in which each file declares its own columns.

    Spark reads a set of files with a single schema, which would misalign CSV columns or fail on a changed Parquet type.
    Tasks therefore read each file's header or footer first, and files are grouped by layout and scanned separately.
    """

    def __init__(self, batch: DataFrame, options: Options):
        super().__init__(batch, options)
        self._damage = batch.sparkSession.sparkContext.accumulator(
            (), AddingAccumulatorParam(())
        )
        self._one_file_per_layout = False

    @staticmethod
    def select(reader: Reader, pattern: str, options: Options) -> DataFrame:
        default_limit = (
            {}
            if "maxbytespertrigger" in options
            else {"maxfilespertrigger": str(FILES_PER_BATCH)}
        )
        return BinaryBatch.select(reader, pattern, {**default_limit, **options}).select(
            "_file_path", "_file_size"
        )

    @property
    def may_be_partial(self) -> bool:
        return super().may_be_partial or len(self._heads) >= FILES_PER_BATCH

    @property
    def damaged(self) -> list[str]:
        return sorted(
            {
                *self._damage.value,
                *(file_info.damage for file_info in self._heads if file_info.damage),
            }
        )

    def backlog(self, pattern: str) -> FileBatch:
        backlog = super().backlog(pattern)
        backlog._one_file_per_layout = not _is_option_enabled(
            self.options, "inferschema"
        )
        return backlog

    @abstractmethod
    def _layout_probe(self) -> Callable[[str], bytes]:
        """Return a function that maps a file URI to its column layout, which is empty if the file has no columns."""

    @abstractmethod
    def _scan(self, paths: list[str], layout: bytes, total_bytes: int) -> _FileScan:
        """Read files that share a layout."""

    @property
    def _reader(self) -> DataFrameReader:
        return self.batch.sparkSession.read.options(**self.options)

    def _named(self, df: DataFrame, names: Sequence[str] | None = None) -> _FileScan:
        return _FileScan.of(
            df,
            _lineage_columns(self.lineage),
            list(map(column, df.columns)),
            names or df.columns,
        )

    @cached_property
    def _heads(self) -> list:
        """One small metadata row per file (or per layout, when sampling), collected to the driver."""
        probe = self._layout_probe()

        def try_read_layout(uri: str) -> dict:
            try:
                return {"layout": probe(uri)}
            except DECODING_ERRORS as error:
                return {"damage": f"{unquote(uri)} ({error})"}

        @arrow_udf("layout binary, damage string")
        def read_layouts(uris: pa.Array) -> pa.Array:
            return pa.array(
                map(try_read_layout, uris.to_pylist()),
                pa.struct({"layout": pa.binary(), "damage": pa.string()}),
            )

        files_df = self.batch.withColumn("_head", read_layouts("_file_path"))
        files_df = files_df.select("_head.*", "_file_path", "_file_size", lit(1))
        if self._one_file_per_layout:
            files_df = files_df.groupBy("layout").agg(
                F.min("damage"), F.min("_file_path"), F.min("_file_size"), count("*")
            )
        return files_df.toDF("layout", "damage", "uri", "size", "files").collect()

    @cached_property
    def _scans(self) -> list[_FileScan]:
        if self.damaged and not _is_option_enabled(self.options, "ignorecorruptfiles"):
            raise CorruptFilesError(f"Cannot read {', '.join(self.damaged)}")
        groups = defaultdict(list)
        for file_info in self._heads:
            if file_info.layout:
                groups[bytes(file_info.layout)].append(file_info)

        def scan_group(layout: bytes) -> _FileScan:
            paths = [
                escape_glob(unquote(file_info.uri)) for file_info in groups[layout]
            ]
            return self._scan(
                paths, layout, sum(file_info.size for file_info in groups[layout])
            )

        layouts = sorted(
            groups,
            key=lambda layout: (
                -sum(file_info.files for file_info in groups[layout]),
                layout,
            ),
        )
        return run_concurrently(self.batch.sparkSession, scan_group, layouts)

    def schemas(self, ignored: Collection[str] = ()) -> list[StructType]:
        return [_drop_fields(scan.schema, ignored) for scan in self._scans]

    def rows(self, schema: StructType, rescue: bool) -> DataFrame | None:
        aligned_dfs = [self._aligned(scan, schema, rescue) for scan in self._scans]
        return reduce(DataFrame.union, aligned_dfs) if aligned_dfs else None

    def _typed(
        self,
        value: Column,
        source_field: StructField,
        target_field: StructField,
        rescue: bool,
    ) -> Column:
        if rescue and not same_type(source_field.dataType, target_field.dataType):
            return lit(None).cast(target_field.dataType)
        return convert(value, source_field.dataType, target_field.dataType)

    def _aligned(self, scan: _FileScan, schema: StructType, rescue: bool) -> DataFrame:
        source_schema = scan.schema
        typed = {
            field.name: (
                self._typed(scan[field.name], source_schema[field.name], field, rescue)
                if field.name in source_schema.names
                else lit(None).cast(field.dataType)
            )
            for field in schema
        }
        columns = [*self.lineage, *(value.alias(name) for name, value in typed.items())]
        if not rescue:
            return scan.rows.select(*columns)
        rescued = {
            name: when(typed.get(name, lit(None)).isNull(), scan[name])
            for name in sorted(source_schema.names)
        }
        rescued_fields = concat_ws(
            ",", *(when(value.isNotNull(), name) for name, value in rescued.items())
        )
        rescued_data = to_json(
            struct(*(value.alias(name) for name, value in rescued.items())),
            {
                "ignoreNullFields": "true",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            },
        )
        return scan.rows.select(
            *columns,
            lit(False).alias("_malformed"),
            when(rescued_fields != "", rescued_fields).alias("_rescued_fields"),
            when(rescued_fields != "", rescued_data).alias("_rescued_data"),
        )


class ParquetBatch(SelfDescribingBatch):
    """Reads Parquet, matching columns by name. With ``rescue``, type mismatches are rescued instead of cast."""

    lineage = {**LINEAGE_TYPES, "_row_index": "bigint"}

    def _layout_probe(self) -> Callable[[str], bytes]:
        return parquet_layout

    def _scan(self, paths: list[str], layout: bytes, total_bytes: int) -> _FileScan:
        return self._named(self._reader.parquet(*paths))


class CsvBatch(SelfDescribingBatch):
    """Reads CSV, matching columns by each file's own header, or by position if the files have no header.

    If a header contains exact duplicate names, the first occurrence keeps the name.
    """

    textual = True

    def _layout_probe(self) -> Callable[[str], bytes]:
        if not _is_option_enabled(self.options, "header"):
            return lambda uri: b"by position"
        return partial(header_line, comment=self.options.get("comment", "").encode())

    def _scan(self, paths: list[str], layout: bytes, total_bytes: int) -> _FileScan:
        schema = self._reader.csv(
            paths if _is_option_enabled(self.options, "inferschema") else paths[0]
        ).schema
        names = list(schema.names)
        # Spark appends the column index to case-insensitive duplicate names. Recover the originals from the header.
        if _is_option_enabled(self.options, "header") and any(
            name.endswith(str(i)) for i, name in enumerate(names)
        ):
            header_row = self._as_text(paths[:1], len(names), header=False).first()
            names = [
                name if name and header_row.index(name) == i else names[i]
                for i, name in enumerate(header_row)
            ]
        return self._named(self._reader.schema(schema).csv(paths), names)

    def _as_text(self, paths: list[str], num_columns: int, **options) -> DataFrame:
        schema = StructType(
            [StructField(f"_c{i}", StringType()) for i in range(num_columns)]
        )
        return self._reader.csv(paths, schema, **options)

    def _aligned(self, scan: _FileScan, schema: StructType, rescue: bool) -> DataFrame:
        if not _is_option_enabled(self.options, "header"):
            paths = [escape_glob(unquote(file_info.uri)) for file_info in self._heads]
            scan = self._named(self._as_text(paths, len(schema)), schema.names)
        return super()._aligned(scan, schema, rescue)

    def _typed(
        self,
        value: Column,
        source_field: StructField,
        target_field: StructField,
        rescue: bool,
    ) -> Column:
        if source_field.dataType == StringType():
            return read_text(value, target_field.dataType, self.options)
        return convert(value, source_field.dataType, target_field.dataType)


class AvroBatch(SelfDescribingBatch):
    """Reads Avro containers. Without spark-avro, tasks decode byte ranges so large files are still read in parallel."""

    def _layout_probe(self) -> Callable[[str], bytes]:
        return avro_layout

    def _scan(self, paths: list[str], layout: bytes, total_bytes: int) -> _FileScan:
        spark = self.batch.sparkSession
        if has_spark_avro(spark):
            return self._named(self._reader.load(paths, "avro"))
        range_bytes = int(self.options.get("rangebytes", AVRO_RANGE_BYTES))
        file_size = col("_file_size")
        start = col("_file_block_start")
        ranges_df = (
            spark.read.load(paths, "binaryFile")
            .select(*_lineage_columns())
            .withColumn(
                "_file_block_start",
                explode(sequence(lit(0), file_size - 1, lit(range_bytes))),
            )
            .withColumn(
                "_file_block_length", least(file_size - start, lit(range_bytes))
            )
            .repartition(
                max(spark.sparkContext.defaultParallelism, total_bytes // range_bytes),
                "_file_path",
                start,
            )
        )
        error_accumulator = (
            self._damage
            if _is_option_enabled(self.options, "ignorecorruptfiles")
            else None
        )
        records_df = _decode_ranges(ranges_df, json.loads(layout), error_accumulator)
        names = records_df.schema["_record"].dataType.names
        return _FileScan.of(
            records_df,
            list(self.lineage),
            [col("_record")[name] for name in names],
            names,
        )


def _decode_ranges(
    ranges_df: DataFrame, avro_schema: dict, damage: Accumulator | None
) -> DataFrame:
    """Decode byte ranges into one row per record. Add corrupt files to ``damage``, or raise if it is None."""

    def report_corrupt_file(uri: str, reason: object) -> None:
        if damage is None:
            raise OSError(f"Cannot read {unquote(uri)} ({reason})")
        damage.add((f"{unquote(uri)} ({reason})",))

    def iter_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, int, bytes]]:
        for i, row in enumerate(batch.to_pylist()):
            uri, start = row["_file_path"], row["_file_block_start"]
            try:
                yield from (
                    (i, *block)
                    for block in iter_avro_blocks(
                        uri, start, start + row["_file_block_length"]
                    )
                )
            except DECODING_ERRORS as error:
                report_corrupt_file(uri, error)

    def decode_blocks(
        batch: pa.RecordBatch, blocks: list[tuple[int, int, bytes]]
    ) -> pa.RecordBatch:
        row_indices, counts, payloads = zip(*blocks, strict=True)
        lineage = batch.take(np.repeat(row_indices, counts))
        records = read_blocks(avro_schema, counts, payloads)
        for uri in lineage["_file_path"].filter(records.is_null()).unique().to_pylist():
            report_corrupt_file(uri, "a record cannot be decoded")
        return lineage.append_column("_record", records).filter(records.is_valid())

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer blocks and decode them in bulk, combining blocks from multiple small files."""
        for batch in batches:
            buffered_blocks, buffered_bytes = [], 0
            for block in iter_blocks(batch):
                buffered_blocks.append(block)
                if (
                    buffered_bytes := buffered_bytes + len(block[-1])
                ) >= AVRO_RANGE_BYTES:
                    yield decode_blocks(batch, buffered_blocks)
                    buffered_blocks, buffered_bytes = [], 0
            if buffered_blocks:
                yield decode_blocks(batch, buffered_blocks)

    record_type, _ = compile_schema(avro_schema)
    return ranges_df.mapInArrow(
        decode_batches,
        StructType([*ranges_df.schema, StructField("_record", record_type)]),
    )


FILE_FORMATS: Mapping[str, type[FileBatch]] = {
    "csv": CsvBatch,
    "json": JsonBatch,
    "avro": AvroBatch,
    "parquet": ParquetBatch,
    "binaryFile": BinaryBatch,
}

"""Decode Avro binary data in Spark tasks, for clusters without the spark-avro package."""

import io
import struct
from collections.abc import Callable, Sequence
from contextlib import suppress
from decimal import Decimal
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_type

from furrowlake.session import register_module_by_value

register_module_by_value(__name__)

Reader = Callable[[BinaryIO], object]

# Exceptions that can be raised when decoding truncated or corrupt data.
DECODING_ERRORS = (LookupError, ValueError, OverflowError)


def read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(max(size, 0))
    if len(data) != size:
        raise ValueError("the data ends too early")
    return data


def read_varint(stream: BinaryIO) -> int:
    """Read an unsigned varint (seven bits per byte, least significant group first)."""
    value = 0
    for shift in range(0, 64, 7):
        byte = stream.read(1)[0]
        value |= (byte & 0x7F) << shift
        if byte < 0x80:
            break
    if byte >= 0x80 or value >> 64:
        raise OverflowError("a number exceeds 64 bits")
    return value


def read_long(stream: BinaryIO) -> int:
    """Read a zigzag-encoded signed long."""
    zigzag = read_varint(stream)
    return (zigzag >> 1) ^ -(zigzag & 1)


def read_bytes(stream: BinaryIO) -> bytes:
    """Read a length-prefixed byte sequence."""
    return read_exactly(stream, read_long(stream))


def _read_int(stream: BinaryIO) -> int:
    value = read_long(stream)
    if not -(2**31) <= value < 2**31:
        raise OverflowError("a number exceeds 32 bits")
    return value


def _read_string(stream: BinaryIO) -> str:
    return read_bytes(stream).decode()


def _read_items(stream: BinaryIO, read_item: Reader) -> list:
    items = []
    while count := read_long(stream):
        if count < 0:
            read_long(
                stream
            )  # Discard the block size in bytes, which is only needed to skip the block.
        items.extend(read_item(stream) for _ in range(abs(count)))
    return items


_PRIMITIVES = {
    "boolean": (BooleanType(), lambda stream: bool(stream.read(1)[0])),
    "int": (IntegerType(), _read_int),
    "long": (LongType(), read_long),
    "float": (
        FloatType(),
        lambda stream: struct.unpack("<f", read_exactly(stream, 4))[0],
    ),
    "double": (
        DoubleType(),
        lambda stream: struct.unpack("<d", read_exactly(stream, 8))[0],
    ),
    "bytes": (BinaryType(), read_bytes),
    "string": (StringType(), _read_string),
}

_LOGICAL_TYPES = {
    "date": (DateType(), _read_int),
    "timestamp-millis": (TimestampType(), lambda stream: read_long(stream) * 1000),
    "timestamp-micros": (TimestampType(), read_long),
}


def compile_schema(schema: str | list | dict) -> tuple[DataType, Reader]:
    """Return the Spark type for a parsed Avro schema and a reader that decodes a single value.

    Raises ``NotImplementedError`` for named type references and for unions other than null plus one type.
    """
    match schema:
        case str() if schema in _PRIMITIVES:
            return _PRIMITIVES[schema]
        case ["null", present] | [present, "null"]:
            data_type, reader = compile_schema(present)
            branch_readers = {
                schema.index("null"): lambda stream: None,
                schema.index(present): reader,
            }
            return data_type, lambda stream: branch_readers[read_long(stream)](stream)
        case {"logicalType": name} if name in _LOGICAL_TYPES:
            return _LOGICAL_TYPES[name]
        case {"logicalType": "decimal", "precision": precision, **stored}:
            scale, (_, reader) = stored.get("scale", 0), compile_schema(stored)
            data_type = DecimalType(precision, scale)
            return data_type, lambda stream: Decimal(
                f"{int.from_bytes(reader(stream), signed=True)}E-{scale}"
            )
        case {"type": "record", "fields": fields}:
            compiled_fields = [
                (field["name"], *compile_schema(field["type"])) for field in fields
            ]
            data_type = StructType(
                [
                    StructField(name, field_type)
                    for name, field_type, _ in compiled_fields
                ]
            )
            return data_type, lambda stream: {
                name: reader(stream) for name, _, reader in compiled_fields
            }
        case {"type": "array", "items": items}:
            data_type, reader = compile_schema(items)
            return ArrayType(data_type), lambda stream: _read_items(stream, reader)
        case {"type": "map", "values": values}:
            value_type, reader = compile_schema(values)
            data_type = MapType(StringType(), value_type)
            return data_type, lambda stream: _read_items(
                stream, lambda s: (_read_string(s), reader(s))
            )
        case {"type": "enum", "symbols": symbols}:
            symbols_by_index = dict(enumerate(symbols))
            return StringType(), lambda stream: symbols_by_index[read_long(stream)]
        case {"type": "fixed", "size": size}:
            return BinaryType(), lambda stream: read_exactly(stream, size)
        case {"type": plain}:
            return compile_schema(plain)
    raise NotImplementedError(f"The Avro type {schema!r} needs the spark-avro package.")


def _find_string_spans(
    data: np.ndarray, starts: np.ndarray, block_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the payload start and stop offsets of the length-prefixed string at each position in ``starts``.

    A malformed or truncated string gets a stop offset past the end of its block.
    """
    byte = data.take(starts, mode="clip").astype(np.int64)
    varints = byte & 0x7F
    starts = starts + 1
    pending = np.flatnonzero(byte >= 0x80)
    for shift in range(7, 63, 7):
        if not len(pending):
            break
        byte = data.take(starts[pending], mode="clip").astype(np.int64)
        varints[pending] |= (byte & 0x7F) << shift
        starts[pending] += 1
        pending = pending[byte >= 0x80]
    varints[pending] = 1
    return starts, np.where(
        varints & 1, block_ends + 1, np.minimum(starts + (varints >> 1), block_ends + 1)
    )


def _is_utf8(values: pa.Array) -> np.ndarray:
    """Return a boolean mask of the values that are valid UTF-8.

    Arrow only validates whole arrays, so the few invalid values are located by bisection.
    """
    with suppress(pa.ArrowInvalid):
        values.cast(pa.large_string())
        return np.ones(len(values), bool)
    mid = len(values) // 2
    return (
        np.concatenate([_is_utf8(values[:mid]), _is_utf8(values[mid:])])
        if mid
        else np.zeros(1, bool)
    )


def _read_string_blocks(
    field_names: Sequence[str], counts: np.ndarray, blocks: pa.Array
) -> pa.StructArray:
    """Decode string-only records, vectorizing across blocks and slicing columns from the underlying buffer."""
    _, offsets, buffer = pa.concat_arrays(
        [blocks, pa.array([b"\0"], blocks.type)]
    ).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(blocks) + 1)
    data = np.frombuffer(buffer, np.uint8)
    block_order = np.argsort(-counts, kind="stable")
    stops = bounds[block_order]
    ends = bounds[block_order + 1]
    first_rows = (np.cumsum(counts) - counts)[block_order]
    spans = np.empty((len(field_names), counts.sum(), 2), np.int64)
    is_corrupt = np.empty(counts.sum(), bool)
    for record_idx, num_active in enumerate(
        np.searchsorted(-counts[block_order], -np.arange(counts.max(initial=0)))
    ):
        stops = stops[:num_active]
        ends = ends[:num_active]
        rows = first_rows[:num_active] + record_idx
        for field_spans in spans:
            starts, stops = _find_string_spans(data, stops, ends)
            field_spans[rows, 0], field_spans[rows, 1] = np.minimum(
                starts, ends
            ), np.minimum(stops, ends)
        is_corrupt[rows] = stops > ends
    columns = []
    for field_spans in spans:
        # Use every start and stop as an Arrow offset, so field values alternate with the gaps between them.
        value_offsets = pa.py_buffer(np.append(field_spans, bounds[-1]))
        columns.append(
            pa.Array.from_buffers(
                blocks.type, field_spans.size, [None, value_offsets, buffer]
            )[::2]
        )
        is_corrupt |= ~_is_utf8(columns[-1])
    valid_indices = pa.array(np.arange(len(is_corrupt)), mask=is_corrupt)
    string_columns = [
        column.take(valid_indices).cast(pa.string()) for column in columns
    ]
    return pa.StructArray.from_arrays(
        string_columns, field_names, mask=pa.array(is_corrupt)
    )


def read_blocks(
    schema: dict, counts: Sequence[int], blocks: pa.Array | Sequence[bytes]
) -> pa.StructArray:
    """Decode the first ``counts[i]`` records of each ``blocks[i]``, returning null for any that cannot be decoded.

    String-only records are decoded column by column, without creating a Python object per record.
    """
    blocks = pa.array(blocks, pa.large_binary()).fill_null(b"")
    if all(field["type"] == "string" for field in schema["fields"]):
        return _read_string_blocks(
            [field["name"] for field in schema["fields"]],
            np.array(counts, np.int64),
            blocks,
        )
    (record_type, reader), records = compile_schema(schema), []
    for count, block in zip(counts, map(io.BytesIO, blocks.to_pylist()), strict=True):
        expected_total = len(records) + count
        with suppress(*DECODING_ERRORS):
            while len(records) < expected_total:
                records.append(reader(block))
        records += [None] * (expected_total - len(records))
    return pa.array(records, to_arrow_type(record_type))

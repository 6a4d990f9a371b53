"""Executor-side readers for landed files: schema metadata in headers and footers, and Avro container byte ranges."""

import bz2
import io
import json
import lzma
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

from furrowlake.functions.avro_records import (
    compile_schema,
    read_bytes,
    read_exactly,
    read_long,
    read_varint,
)
from furrowlake.session import register_module_by_value

register_module_by_value(__name__)

_AVRO_MAGIC = b"Obj\x01"
_SYNC_BYTES = 16
_DECOMPRESSORS = {
    b"null": bytes,
    b"deflate": lambda block: zlib.decompress(block, -zlib.MAX_WBITS),
    b"snappy": lambda block: pa.decompress(
        block[:-4], read_varint(io.BytesIO(block)), "snappy", asbytes=True
    ),
    b"zstandard": lambda block: pa.input_stream(
        pa.py_buffer(block), compression="zstd"
    ).read(),
    b"bzip2": bz2.decompress,
    b"xz": lzma.decompress,
}


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


def _open(uri: str) -> BinaryIO:
    fs, path = resolve_filesystem(uri)
    return io.BufferedReader(fs.open_input_file(path))


def parquet_layout(uri: str) -> bytes:
    """Return the serialized column paths and types from a Parquet file's footer."""
    fs, path = resolve_filesystem(uri)
    schema = pq.read_metadata(path, filesystem=fs).schema
    return repr(
        [
            (column.path, column.physical_type, str(column.logical_type))
            for column in schema
        ]
    ).encode()


def header_line(uri: str, comment: bytes = b"") -> bytes:
    """Return the first non-blank, non-comment line of a text file, which may be compressed."""
    fs, path = resolve_filesystem(uri)
    with io.BufferedReader(fs.open_input_stream(path)) as lines:
        return next(
            (
                line
                for line in lines
                if line.strip() and not (comment and line.startswith(comment))
            ),
            b"",
        )


def _read_avro_header(stream: BinaryIO) -> dict[str, bytes]:
    if stream.read(len(_AVRO_MAGIC)) != _AVRO_MAGIC:
        raise ValueError("not an Avro container")
    _, read_metadata = compile_schema({"type": "map", "values": "bytes"})
    return dict(read_metadata(stream))


def avro_layout(uri: str) -> bytes:
    """Return the writer schema from an Avro container's header."""
    with _open(uri) as stream:
        return json.dumps(json.loads(_read_avro_header(stream)["avro.schema"])).encode()


def iter_avro_blocks(uri: str, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Yield (record count, decompressed bytes) for each block whose leading sync marker starts in ``[start, end)``."""
    with _open(uri) as stream:
        decompress = _DECOMPRESSORS[
            _read_avro_header(stream).get("avro.codec", b"null")
        ]
        start = max(start, stream.tell())
        sync_marker = read_exactly(stream, _SYNC_BYTES)
        stream.seek(start)
        offset = stream.read(max(end - start, 0) + _SYNC_BYTES - 1).find(sync_marker)
        if offset < 0:
            return
        stream.seek(start + offset + _SYNC_BYTES)
        while stream.tell() - _SYNC_BYTES < end and stream.peek(1):
            record_count, block = read_long(stream), read_bytes(stream)
            if stream.read(_SYNC_BYTES) != sync_marker:
                raise ValueError("a block does not end with the sync marker")
            try:
                decompressed = decompress(block)
            except (OSError, zlib.error, lzma.LZMAError) as error:
                raise ValueError(f"a block cannot be decompressed: {error}") from error
            if not 0 <= record_count <= len(decompressed):
                raise ValueError("a block cannot hold the records that it states")
            yield record_count, decompressed

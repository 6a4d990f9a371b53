"""An independent reference reader and writer backed by the Avro Java library bundled with Spark."""

import json
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import SparkSession


def string_record(*names: str) -> dict:
    return {
        "type": "record",
        "name": "Strings",
        "fields": [{"name": name, "type": "string"} for name in names],
    }


class AvroLibrary:
    """A wrapper around the Avro Java library that accepts and returns records in Avro's JSON encoding."""

    def __init__(self, spark: SparkSession, schema: dict):
        self._io = spark._jvm.java.io
        self._avro = spark._jvm.org.apache.avro
        self._schema = self._avro.Schema.Parser().parse(json.dumps(schema))
        self._reader = self._avro.generic.GenericDatumReader(self._schema)
        self._writer = self._avro.generic.GenericDatumWriter(self._schema)
        self._decoders = self._avro.io.DecoderFactory.get()

    def _datum(self, record: dict):
        return self._reader.read(
            None, self._decoders.jsonDecoder(self._schema, json.dumps(record))
        )

    def encode(self, record: dict) -> bytes:
        output = self._io.ByteArrayOutputStream()
        self._writer.write(
            self._datum(record),
            self._avro.io.EncoderFactory.get().directBinaryEncoder(output, None),
        )
        return bytes(output.toByteArray())

    def decode(self, payload: bytes) -> dict:
        return json.loads(
            self._reader.read(
                None, self._decoders.binaryDecoder(payload, None)
            ).toString()
        )

    def write_container(
        self, path: Path, blocks: Iterable[Iterable[dict]], codec: str = "null"
    ) -> None:
        file_writer = self._avro.file.DataFileWriter(self._writer)
        file_writer.setCodec(self._avro.file.CodecFactory.fromString(codec))
        file_writer.create(self._schema, self._io.File(str(path)))
        for block in blocks:
            for record in block:
                file_writer.append(self._datum(record))
            file_writer.sync()
        file_writer.close()

    def read_container(self, data: bytes) -> list[dict]:
        """Read the records of a container file using its embedded schema."""
        reader = self._avro.generic.GenericDatumReader()
        records = self._avro.file.DataFileStream(
            self._io.ByteArrayInputStream(data), reader
        )
        return [json.loads(record.toString()) for record in records]

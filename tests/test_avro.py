"""Test Avro encoding and decoding against the reference Avro library. The corrupt payloads are synthetic."""

import io
import json
from contextlib import suppress
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from furrowlake.functions.avro import (
    decode_record,
    encode_string_record,
    strip_schema_id_prefix,
)
from furrowlake.functions.avro_records import (
    DECODING_ERRORS,
    compile_schema,
    read_blocks,
)
from furrowlake.session import create_small_dataframe
from tests.avro_library import AvroLibrary, string_record
from tests.support import at, collect_rows

PAIR_SCHEMA = string_record("a", "b")
BYTES = st.lists(st.sampled_from([0, 0, 0, 1, 2, 2, 4, 97, 128, 130]), max_size=12).map(
    bytes
)
TEXTS = ["", "a", "año 🌱", "x" * 63, "x" * 64, "x" * 8191, "x" * 8192, "x" * 1_100_000]


def decode_payloads(spark, payloads, schema):
    df = create_small_dataframe(
        spark, [(payload,) for payload in payloads], "payload binary"
    ).coalesce(1)
    return collect_rows(
        df.select(
            decode_record(spark, col("payload"), json.dumps(schema)).alias("it")
        ).select("it.*")
    )


def test_encoding_matches_avro_library(spark):
    library = AvroLibrary(spark, PAIR_SCHEMA)
    pairs = list(zip(TEXTS, reversed(TEXTS), strict=True))
    encoded_df = create_small_dataframe(
        spark, [*pairs, ("a", None)], "a string, b string"
    ).select(encode_string_record("a", "b"))
    assert collect_rows(encoded_df) == [
        *((library.encode({"a": a, "b": b}),) for a, b in pairs),
        (None,),
    ]


def test_decoding_ignores_trailing_bytes(spark):
    library = AvroLibrary(spark, PAIR_SCHEMA)
    payloads = [library.encode({"a": text, "b": "end"}) + b"\x01\x02" for text in TEXTS]
    assert decode_payloads(spark, payloads, PAIR_SCHEMA) == [
        (text, "end") for text in TEXTS
    ]


@pytest.mark.parametrize(
    "damaged",
    [None, b"", b"\x02a", b"\x02a\x04b", b"\x01\x00", b"\xff" * 12, b"\x02\xff\x00"],
)
def test_corrupt_payload_decodes_to_nulls_without_affecting_other_rows(spark, damaged):
    assert decode_payloads(
        spark, [b"\x02a\x00", damaged, b"\x00\x02b"], PAIR_SCHEMA
    ) == [("a", ""), (None, None), ("", "b")]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.tuples(st.integers(0, 3), st.none() | BYTES)), st.integers(0, 2))
def test_columnar_decoding_matches_row_by_row_decoding(blocks, offset):
    (_, read_record), expected = (
        compile_schema(
            json.loads(json.dumps(PAIR_SCHEMA).replace('"string"', '"bytes"'))
        ),
        [],
    )
    for count, block in blocks[offset:]:
        stream = io.BytesIO(block)
        records = [None] * count
        with suppress(*DECODING_ERRORS):
            for index in range(count):
                record = read_record(stream)
                with suppress(UnicodeDecodeError):
                    records[index] = {
                        name: value.decode() for name, value in record.items()
                    }
        expected += records
    counts = [count for count, _ in blocks]
    contents = pa.array([block for _, block in blocks], pa.binary())
    assert (
        read_blocks(PAIR_SCHEMA, counts[offset:], contents[offset:]).to_pylist()
        == expected
    )


def test_decodes_all_supported_types(spark):
    # Each case is (Avro type, value in Avro's JSON encoding, expected Spark value).
    cases = [
        ("boolean", True, True),
        ("int", -(2**31), -(2**31)),
        ("long", 2**63 - 1, 2**63 - 1),
        ("float", 1.5, 1.5),
        ("double", -0.1, -0.1),
        ("bytes", "ÿ", b"\xff"),
        (["null", "string"], None, None),
        (["long", "null"], {"long": 5}, 5),
        ({"type": "array", "items": "int"}, [1, 2], [1, 2]),
        ({"type": "map", "values": "int"}, {"k": 1}, [("k", 1)]),
        ({"type": "enum", "name": "Channel", "symbols": ["ios", "web"]}, "web", "web"),
        ({"type": "fixed", "name": "Two", "size": 2}, "ab", b"ab"),
        ({"type": "int", "logicalType": "date"}, 1, date(1970, 1, 2)),
        (
            {"type": "long", "logicalType": "timestamp-millis"},
            1500,
            at("1970-01-01 00:00:01.5"),
        ),
        (
            {"type": "bytes", "logicalType": "decimal", "precision": 4, "scale": 2},
            "ÿ",
            Decimal("-0.01"),
        ),
        (PAIR_SCHEMA, {"a": "1", "b": "2"}, {"a": "1", "b": "2"}),
    ]
    avro_types, json_values, expected = zip(*cases, strict=True)
    fields = [
        {"name": f"f{index}", "type": avro_type}
        for index, avro_type in enumerate(avro_types)
    ]
    schema = {"type": "record", "name": "Everything", "fields": fields}
    payload = AvroLibrary(spark, schema).encode(
        {f"f{index}": value for index, value in enumerate(json_values)}
    )
    assert decode_payloads(spark, [payload, payload[:-1]], schema) == [
        expected,
        (None,) * len(cases),
    ]


def test_unsupported_type_raises_before_any_job_runs():
    with pytest.raises(NotImplementedError, match="spark-avro"):
        compile_schema(
            {
                "type": "record",
                "name": "Either",
                "fields": [{"name": "a", "type": ["int", "string"]}],
            }
        )


def test_strip_schema_id_prefix_removes_first_five_bytes(spark):
    payloads_df = create_small_dataframe(
        spark, [(b"\0\0\0\0\x2a\x02a",), (b"\0\0",), (None,)], "payload binary"
    )
    assert collect_rows(payloads_df.select(strip_schema_id_prefix(col("payload")))) == [
        (b"\x02a",),
        (b"",),
        (None,),
    ]

"""Tests for parsing timestamps, numbers and JSON fields. All malformed and truncated inputs are synthetic."""

import json
from datetime import date
from decimal import Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from furrowlake.functions.casts import conform_to_schema, finite_or_null
from furrowlake.functions.times import (
    HOUR,
    floor_instant,
    format_instant,
    parse_instant,
    utc_date,
    utc_period,
)
from furrowlake.operators.json_rows import infer_schema, expand_json_fields
from furrowlake.session import create_small_dataframe
from furrowlake.silver.event_repair import promote_rescued_fields
from tests.support import at, collect_rows

JSON_TEXT = st.text('":\\1.[]{},é\n$', max_size=5)
JSON_VALUE = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | JSON_TEXT,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(JSON_TEXT, children, max_size=2),
    max_leaves=4,
)


def make_single_column_df(spark, values, data_type="string"):
    return create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )


def spread(spark, documents, schema, rescue=False):
    expanded_df = expand_json_fields(
        make_single_column_df(spark, documents),
        "value",
        StructType.fromDDL(schema),
        rescue,
    )
    return collect_rows(expanded_df.drop("value"))


def test_parses_valid_timestamps(spark):
    expected = {
        "2026-03-08T02:30:00": at("2026-03-08 02:30:00"),
        "2026-01-01 10:00:00.25": at("2026-01-01 10:00:00.250"),
        "2026-01-01T10:00:00.123456789Z": at("2026-01-01 10:00:00.123456"),
        "2026-01-01T00:30:00+01:00": at("2025-12-31 23:30:00"),
        "2026-01-01T00:30:00-0330": at("2026-01-01 04:00:00"),
    }
    assert (
        dict(
            collect_rows(
                make_single_column_df(spark, expected).select(
                    "value", parse_instant("value")
                )
            )
        )
        == expected
    )


def test_invalid_timestamps_parse_to_null(spark):
    invalid = [
        None,
        "",
        "now",
        "2026",
        "10:00:00",
        "1774284041142",
        "05/02/2026 07:40:07",
        "2026-02-30T00:00:00",
    ]
    invalid += [
        "2026-01-01T24:00:00",
        "2026-01-01T10:00:00 EST",
        "2026-01-01T10:00:00+25:00",
        "2026-01-01T10:00:00\n",
    ]
    assert set(
        collect_rows(
            make_single_column_df(spark, invalid).select(parse_instant("value"))
        )
    ) == {(None,)}


def test_formats_fractional_seconds_only_when_nonzero(spark):
    timestamps = [
        "2026-03-08T02:30:00",
        "2026-01-01T10:00:00.250000",
        "1969-12-31T23:59:59.000001",
        None,
    ]
    assert collect_rows(
        make_single_column_df(spark, timestamps).select(
            format_instant(parse_instant("value"))
        )
    ) == [(ts,) for ts in timestamps]


def test_timestamp_truncation_uses_utc_before_and_after_epoch(spark):
    timestamps_df = make_single_column_df(
        spark, [at("2026-03-02 00:10"), at("1969-12-31 23:59:59.5")], "timestamp"
    )
    assert collect_rows(
        timestamps_df.select(
            utc_date("value"), utc_period("value", "week"), floor_instant("value", HOUR)
        )
    ) == [
        (date(2026, 3, 2), date(2026, 3, 2), at("2026-03-02 00:00")),
        (date(1969, 12, 31), date(1969, 12, 29), at("1969-12-31 23:00")),
    ]


def test_bigint_cast_accepts_only_integer_strings(spark):
    expected = {
        " 007 ": 7,
        "+5": 5,
        "-3": -3,
        "12.5": None,
        "1,200": None,
        "1e3": None,
        "": None,
        "9" * 19: None,
    }
    assert collect_rows(
        conform_to_schema(make_single_column_df(spark, expected), "value bigint")
    ) == [(value,) for value in expected.values()]


def test_decimals_round_half_away_from_zero_and_overflow_to_null(spark):
    totals_df = make_single_column_df(
        spark,
        map(Decimal, ["1.005", "-1.005", "-0.004", "9999999999.995"]),
        "decimal(18,4)",
    )
    expected = [Decimal("1.01"), Decimal("-1.01"), 0, None]
    assert collect_rows(
        conform_to_schema(totals_df, "value decimal(12,2), absent int")
    ) == [(total, None) for total in expected]


def test_non_finite_values_become_null(spark):
    numbers_df = make_single_column_df(
        spark, [1.5, float("nan"), float("-inf"), None], "double"
    )
    assert collect_rows(numbers_df.select(finite_or_null("value"))) == [
        (1.5,),
        (None,),
        (None,),
        (None,),
    ]


def test_fields_match_by_exact_name_and_json_type(spark):
    documents = [
        '{"n": 1, "x": 2, "s": "text", "b": true}',
        '{"n": "1", "x": "2.5", "s": 7, "b": "true"}',
        '{"n": 1.0, "x": 1e2, "s": [1,2], "b": 1}',
        '{"N": 1, "n": 3000000000, "x": null}',
    ]
    assert spread(spark, documents, "n int, x double, s string, b boolean") == [
        (1, 2.0, "text", True),
        (None, None, "7", None),
        (None, 100.0, "[1,2]", None),
        (None, None, None, None),
    ]


def test_input_other_than_single_json_object_is_rescued_verbatim(spark):
    documents = [
        '{"n": 1',
        '{"n": 1} tail',
        '{"n": 1}{"n": 2}',
        '{"n": 1}, {"n": 2}',
        "{'n': 1}",
        '[{"n": 1}]',
    ]
    documents += [
        "null",
        "7",
        '{"n": NaN}',
        '{"n": 1}]}',
        '{"n": 1}], "other": [{}',
        '{"n": 1, "m": {"k": 2}',
    ]
    documents += ['{"n": 1,', '{"n": [1', '{"n": "cut', '{"n": 1},', '""', "[]"]
    documents += [
        '{"n":1},{"end_of_document":""}',
        '{"n":1},{"end":""}',
        "{1: 2}",
        '{"n": 01}',
        '{"n": 1.}',
        '{"n": -}',
    ]
    assert spread(spark, documents, "n int", rescue=True) == [
        (None, True, None, text) for text in documents
    ]


def test_undeclared_and_type_mismatched_fields_are_rescued(spark):
    clean_row, drifted_row = spread(
        spark,
        ['{"n": null}', '{"z": null, "n": "x", "A": {"b": [1]}}'],
        "n int",
        rescue=True,
    )
    assert clean_row == (None, False, None, None)
    assert drifted_row[:3] == (None, False, "A,n,z")
    assert json.loads(drifted_row[3]) == {"z": None, "n": "x", "A": {"b": [1]}}


def test_duplicate_nested_key_does_not_affect_other_fields(spark):
    document = '{"n": 1, "x": "12.5", "other": {"k": 1, "k": 2}}'
    rescued_json = '{"other":{"k":1,"k":2},"x":"12.5"}'
    assert spread(spark, [document], "n int, x double", rescue=True) == [
        (1, None, False, "other,x", rescued_json)
    ]


def test_recovers_renamed_customer_id_despite_duplicate_nested_key(spark):
    documents_df = make_single_column_df(
        spark,
        [
            '{"customerId": "C1", "campaign": {"code": "x", "paid": true, "k": 1, "k": 2}}'
        ],
    )
    bronze_df = expand_json_fields(
        documents_df, "value", StructType.fromDDL("customer_id string"), rescue=True
    )
    assert collect_rows(
        promote_rescued_fields(bronze_df).select(
            "customer_id", "campaign_code", "campaign_paid"
        )
    ) == [("C1", "x", True)]


def test_preserves_numeric_literals_in_string_columns_and_rescued_data(spark):
    values = [
        "1.10",
        "12345678.5",
        "12345678901234567890.5",
        "1e400",
        "-0",
        "2E+3",
        '[1.10,{"a":1e400,"b":"1.10:"}]',
    ]
    documents = [f'{{"s": {value}, "other":{value}}}' for value in values]
    assert spread(spark, documents, "s string", rescue=True) == [
        (value, False, "other", f'{{"other":{value}}}') for value in values
    ]
    assert spread(spark, ['{"x": 1e400}'], "x double", rescue=True) == [
        (None, False, "x", '{"x":1e400}')
    ]


@settings(
    deadline=None,
    max_examples=5,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    objects=st.lists(
        st.dictionaries(JSON_TEXT, JSON_VALUE, min_size=1, max_size=3), min_size=30
    )
)
def test_any_object_is_rescued_unchanged(spark, objects):
    rescued_rows = spread(spark, map(json.dumps, objects), "absent int", rescue=True)
    assert [json.loads(row[-1]) for row in rescued_rows] == objects


def test_parses_long_escaped_string_without_truncation(spark):
    text = '"1\\' * 100_000
    assert spread(spark, [json.dumps({"s": text})], "s string") == [(text,)]


def test_schema_inference_widens_types_to_fit_all_values(spark):
    documents = [
        '{"whole": 1, "mixed": 1, "wide": 1, "junk": 1, "flag": true, "nested": {"a": 1}, "list": [1]}',
        '{"whole": 2, "mixed": 0.5, "wide": 99999999999999999999, "junk": "1", "nested": {"b c": "x"}, "list": []}',
        '{"ignored": 1',
    ]
    inferred_types = {
        field.name: field.dataType.simpleString()
        for field in infer_schema(make_single_column_df(spark, documents), "value")
    }
    assert inferred_types == {
        "whole": "bigint",
        "mixed": "double",
        "wide": "double",
        "junk": "string",
        "flag": "boolean",
        "nested": "struct<a:bigint,b c:string>",
        "list": "array<bigint>",
    }

"""Tests for adding type tags to JSON before parsing. All malformed input is synthetic."""

from itertools import product
from unittest.mock import patch

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from furrowlake.functions import json_objects
from furrowlake.session import create_small_dataframe
from tests.support import collect_rows


def tagged(spark, documents):
    df = create_small_dataframe(
        spark, [(document,) for document in documents], "value string"
    )
    return [
        text
        for (text,) in collect_rows(
            df.select(json_objects._add_type_tags(col("value")))
        )
    ]


def test_simple_object_is_tagged_without_regexp_replace(spark):
    with patch.object(F, "regexp_replace", return_value=lit(None)):
        assert tagged(spark, ['{"é":"10:30","":""}']) == ['{":é":":10:30",":":":"}']


def test_fast_path_and_general_path_produce_same_tags(spark):
    fragments = [
        "",
        ":",
        ",",
        "a:",
        "a,",
        "é",
        "1",
        '"',
        '\\"',
        "\\",
        "{",
        "\n",
        '":"',
        '":1,"',
    ]
    documents = [
        '{"%s":"%s","%s":"z"}' % parts for parts in product(fragments, repeat=3)
    ]
    assert tagged(spark, documents) == [
        text[1:] for text in tagged(spark, [f" {document}" for document in documents])
    ]

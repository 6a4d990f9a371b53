"""Small synthetic text corpora for tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from furrowlake.session import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "two joined words",
    "ÀB c\x0bd\x1ce 😀 語",
    " padded  text\n\nhere ",
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "part",
        "draw",
        "tie",
        "bucket",
        "tile",
        "label",
        "mark",
        "number",
        "identity",
        "found",
        "verdict",
    ),
    *("node", "count", "copy", "odd.`name"),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(chance: random.Random, words: int) -> str:
    """Generate sentences of random words with no repeated long n-grams."""
    tokens = [
        "".join(chance.choices("aeioulmnrst", k=chance.randint(2, 8)))
        for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    )


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def with_extra_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns with potentially conflicting names, each containing its own name as a literal."""
    return df.select(
        "*",
        *(lit(name).alias(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_names))
    )


def assert_extra_columns_preserved(df: DataFrame) -> None:
    table = df.toArrow()
    assert (
        len(table)
        and len({name.lower() for name in table.column_names}) == table.num_columns
    )
    assert all(
        table[name].unique().to_pylist() == [name] for name in CONFLICTING_COLUMN_NAMES
    )

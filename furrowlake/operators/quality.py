"""Named data quality rules. A row passes a rule only if its condition is true; false and null both fail."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

Rules = Mapping[str, str]


def _passes_rule(condition: str) -> Column:
    return coalesce(expr(condition), lit(False))


def passes_all(rules: Rules) -> Column:
    """Return a non-null boolean column indicating whether a row passes every rule."""
    return reduce(operator.and_, map(_passes_rule, rules.values()), lit(True))


def filter_valid_rows(rows: DataFrame, rules: Rules) -> DataFrame:
    """Return rows that pass every rule. Conditions are applied without ``coalesce`` to allow predicate pushdown."""
    return reduce(DataFrame.where, rules.values(), rows)


def filter_invalid_rows(
    rows: DataFrame, rules: Rules, reasons: str | None = None
) -> DataFrame:
    """Return the complement of ``filter_valid_rows``. ``reasons`` names an optional column listing the failed rules."""
    invalid_df = rows.filter(~passes_all(rules))
    if reasons is None:
        return invalid_df
    failed_rules = (
        when(~_passes_rule(condition), name) for name, condition in rules.items()
    )
    return invalid_df.withColumn(reasons, concat_ws(",", *failed_rules))


def evaluate_rules(
    rows: DataFrame, rules: Rules, by: Sequence[str] = ()
) -> tuple[DataFrame, Rules]:
    """Return the ``by`` columns with one flag per rule, plus rules of the same names that reference those flags."""
    flags = {name: f"_holds_{index}" for index, name in enumerate(rules)}
    return (
        rows.select(
            *by,
            *(_passes_rule(rules[name]).alias(flag) for name, flag in flags.items()),
        ),
        flags,
    )


def rule_counts(rows: DataFrame, rules: Rules, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows that ``passed`` and ``failed`` each ``rule_name`` per group, in a single scan."""
    counts = (
        struct(
            lit(name).alias("rule_name"),
            count_if(_passes_rule(condition)).alias("passed"),
            count_if(~_passes_rule(condition)).alias("failed"),
        )
        for name, condition in rules.items()
    )
    return (
        rows.groupBy(*by)
        .agg(array(*counts).alias("_counts"))
        .select(*by, inline("_counts"))
    )

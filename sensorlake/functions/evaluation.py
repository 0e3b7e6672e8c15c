"""Helpers for evaluating an expensive expression only once per row.

The optimizer inlines an expression into every filter and branch that uses it, which would parse a document many times.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, get, inline, struct, transform

_COLUMNS_PER_METHOD = 4


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a single-row generator, which blocks predicate pushdown on the resulting column."""
    return explode(array(value))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add multiple `columns` in the same way as `evaluate_once`. Unlike `bind_value`, this supports codegen.

    Each generator gets its own generated method, with few enough columns that the JVM will still JIT-compile it.
    """
    aliased_cols = [value.alias(name) for name, value in columns.items()]
    for start in range(0, len(aliased_cols), _COLUMNS_PER_METHOD):
        df = df.select(
            "*",
            inline(array(struct(*aliased_cols[start : start + _COLUMNS_PER_METHOD]))),
        )
    return df


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often `func` references it.

    This also keeps `func` out of the whole-stage codegen method, which the JVM won't JIT-compile if it is too large.
    """
    return get(transform(array(value), func), 0)

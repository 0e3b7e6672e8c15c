"""Helpers for the eight positional measure fields of a reading."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, stack, when

from sensorlake.schemas import FIELD_NUMBERS


def field_name(number: int) -> str:
    """Return the column name for a field number. Raises ValueError for numbers outside 1-8."""
    if isinstance(number, bool) or number not in FIELD_NUMBERS:
        raise ValueError(f"field number must be from 1 to 8, not {number!r}")
    return f"field{int(number)}"


def stack_fields(field_numbers: Iterable[int]) -> Column:
    """Return a generator expression that unpivots a reading into one (`field_number`, `value`) row per field."""
    column_names = {number: field_name(number) for number in field_numbers}
    if not column_names:
        raise ValueError("at least one field number is needed")
    stack_args = [
        arg
        for number, name in column_names.items()
        for arg in (lit(int(number)), col(name))
    ]
    return stack(lit(len(column_names)), *stack_args).alias("field_number", "value")


def field_by_number(
    number: Column, candidates: Iterable[int] = FIELD_NUMBERS
) -> Column:
    """Return the value of the field selected by each row's `number`. Only the fields in `candidates` are read."""
    return coalesce(
        *(
            when(number == candidate, col(field_name(candidate)))
            for candidate in candidates
        )
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether any condition is true, treating null as false."""
    return coalesce(reduce(or_, conditions), lit(False))

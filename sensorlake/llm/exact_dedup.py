"""Exact deduplication by most-significant-digit radix partitioning.

All documents start in one group. Each level splits the groups by the next bytes of their texts, until a group has one
member or its texts are exhausted. Members of a final group are byte-identical, so there is no risk of hash collisions.

The first level shuffles only a short prefix per document and resolves nearly all unique documents. The chunk size
grows at later levels, so the longest possible text needs eight levels.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    regexp_replace,
    substr,
    substring,
    when,
)

from sensorlake.llm.frames import (
    deduplicate_by_id,
    with_group_totals,
    filter_by_ids,
    exclude_ids,
)
from sensorlake.session import checkpointed

FIRST_LEVEL_BYTES = 64
_LEVEL_GROWTH = 16
_MAX_LEVEL_BYTES = 2**30


def with_single_spaces(text: Column) -> Column:
    """Collapse each run of ASCII whitespace in `text` to a single space. Null is treated as empty."""
    # Most runs are already a single space, so not matching those saves most of the work.
    return regexp_replace(
        coalesce(text, lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


def find_exact_duplicate_groups(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = with_single_spaces,
    first_level_bytes: int = FIRST_LEVEL_BYTES,
) -> DataFrame:
    """Group documents with identical normalized text.

    Returns one row per document with `doc_id`, `keep_id` (the minimum id in its group), `group_size` and `kept`.

    Texts are compared in full, regardless of length, after applying `normalize`. Null and empty texts are treated as
    equal. Rows with a null `doc_id` are dropped, the rest are deduplicated by `doc_id`, and only the `text` column is
    compared. Empty input produces no rows.
    """
    return _compute_duplicate_groups(
        deduplicate_by_id(docs, "doc_id"), normalize, first_level_bytes
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Callable[[Column], Column] = with_single_spaces
) -> DataFrame:
    """Return the rows that `find_exact_duplicate_groups` marks as `kept`, with all columns unchanged."""
    docs = deduplicate_by_id(docs, "doc_id")
    duplicates = _compute_duplicate_groups(docs, normalize, FIRST_LEVEL_BYTES).filter(
        "NOT kept"
    )
    return exclude_ids(docs, "doc_id", duplicates.select("doc_id"))


def _compute_duplicate_groups(
    docs: DataFrame, normalize: Callable[[Column], Column], level_bytes: int
) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), "text")
    content = coalesce(normalize(col("text")), lit("")).cast("binary")
    prefixes = texts.select(
        "doc_id",
        lit(0).alias("parent"),
        substring(content, 1, level_bytes).alias("digits"),
    )
    levels = [_split_groups(checkpointed(prefixes), level_bytes)]
    unresolved = filter_by_ids(
        texts, "doc_id", levels[0].filter("NOT settled").select("doc_id")
    ).select(
        "doc_id",
        substring(content, 1, level_bytes).alias("parent"),
        substr(content, lit(level_bytes + 1)).alias("rest"),
    )
    while levels[-1].filter("NOT settled").count():
        level_bytes = min(level_bytes * _LEVEL_GROWTH, _MAX_LEVEL_BYTES)
        next_chunks = unresolved.select(
            "doc_id",
            "parent",
            substring("rest", 1, level_bytes).alias("digits"),
            substr("rest", lit(level_bytes + 1)).alias("rest"),
        )
        levels.append(_split_groups(next_chunks, level_bytes))
        unresolved = (
            levels[-1].filter("NOT settled").withColumnRenamed("keep_id", "parent")
        )
    resolved = (
        level.filter("settled").select("doc_id", "keep_id", "group_size")
        for level in levels
    )
    return reduce(DataFrame.union, resolved).withColumn(
        "kept", col("doc_id") == col("keep_id")
    )


def _split_groups(df: DataFrame, level_bytes: int) -> DataFrame:
    """Split each `parent` group by the next `digits`. Each subgroup is identified by its minimum `doc_id`."""
    aggs = {"keep_id": F.min("doc_id"), "group_size": count("*")}
    subgroups = with_group_totals(df, ["parent", "digits"], aggs, "doc_id")
    subgroups = subgroups.withColumn(
        "settled", (col("group_size") == 1) | (length("digits") < level_bytes)
    )
    if "rest" in df.columns:
        subgroups = subgroups.withColumn("rest", when(~col("settled"), col("rest")))
    return checkpointed(subgroups.drop("parent", "digits"))

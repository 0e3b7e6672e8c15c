"""Synthetic texts and tables for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.builders import DataFrameBuilder

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "count",
    "size",
    "_salt",
    "first",
    "kept",
    "component_id",
    "score",
    "copies",
    "host",
    "part",
)


def make_documents(
    builder: DataFrameBuilder, texts: Iterable[str | None], *extra_rows: tuple
) -> DataFrame:
    """Build documents from `texts` (IDs from 0) and `extra_rows` of (ID, text), with conflicting columns added."""
    return add_conflicting_columns(
        builder.frame("doc_id long, text string", [*enumerate(texts), *extra_rows])
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(2).withColumns(
        {name: create_map(lit("made"), lit("up")) for name in CONFLICTING_COLUMNS}
    )


def generate_words(
    rng: random.Random, count: int, vocabulary: int = 10**6
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component."""
    components = {node: node for node in ids}
    for src, dst in edges:
        low, high = sorted((components[src], components[dst]))
        if low != high:
            components = {
                node: low if root == high else root for node, root in components.items()
            }
    return components

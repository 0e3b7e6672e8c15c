"""Build a generalized suffix array and its longest common prefix (LCP) array using only DataFrame operations.

Suffixes are ranked by prefix doubling (Manber and Myers, "Suffix Arrays", 1993): the rank of a suffix's first 2h
symbols is derived from the rank of its first h symbols and that of the suffix h positions later.

A position is identified by `doc_id` and `place`. Consecutive positions in a document form a sequence; a gap ends it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    element_at,
    explode,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from sensorlake.llm.frames import Materializer, broadcast_if_small, with_row_number

_END_SENTINEL = -1


def rank_suffixes(symbols: DataFrame, materialize: Materializer) -> DataFrame:
    """Compute the suffix length (`remaining`) and `ranks` for each position. `symbol` must be non-negative.

    `ranks[k]` is the rank of the suffix's first 2**k symbols, so ordering by `ranks` sorts the suffixes. A sequence
    is excluded from further doubling once its full length is ranked. Other columns are passed through.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("place")
    sequence_window = Window.partitionBy("doc_id", "sequence")

    def with_next_rank(suffixes: DataFrame, prefix_length: int) -> DataFrame:
        next_rank = lead(element_at("ranks", -1), prefix_length).over(doc_window)
        return materialize(
            suffixes.withColumn(
                "next",
                when(col("remaining") > prefix_length, next_rank).otherwise(
                    _END_SENTINEL
                ),
            )
        )

    initial_suffixes = (
        symbols.withColumn("sequence", col("place") - row_number().over(doc_window))
        .withColumn("length", count("*").over(sequence_window))
        .withColumn(
            "remaining", F.max("place").over(sequence_window) - col("place") + 1
        )
        .withColumn("ranks", array(col("symbol").cast("long")))
        .drop("sequence", "symbol")
    )
    prefix_length, finished = 1, []
    suffixes = with_next_rank(initial_suffixes, prefix_length)
    max_length = suffixes.agg(F.max("length")).first()[0] or 0
    while prefix_length < max_length:
        finished.append(suffixes.filter(col("length") <= prefix_length))
        active_suffixes = suffixes.filter(col("length") > prefix_length).withColumn(
            "rank", element_at("ranks", -1)
        )
        rank_pairs = (
            active_suffixes.select("rank", "next").distinct().orderBy("rank", "next")
        )
        reranked = active_suffixes.join(
            rank_pairs.withColumn("doubled", monotonically_increasing_id()),
            ["rank", "next"],
        )
        reranked = reranked.withColumn(
            "ranks", array_append("ranks", col("doubled"))
        ).drop("rank", "doubled")
        prefix_length *= 2
        suffixes = with_next_rank(reranked, prefix_length)
    return reduce(DataFrame.unionByName, finished, suffixes).drop("length", "next")


def build_lcp_array(suffixes: DataFrame, materialize: Materializer) -> DataFrame:
    """Build the LCP array from the output of `rank_suffixes`, omitting zero entries.

    Each row has a suffix array index (`slot`), the previous suffix (`before`), the current suffix (`at`) and their
    LCP length (`common`).
    """
    sorted_suffixes = with_row_number(
        suffixes, "slot", [], ["ranks", "doc_id", "place"]
    )
    sorted_suffixes = materialize(
        sorted_suffixes.select("slot", struct(*suffixes.columns).alias("at"))
    )
    previous = sorted_suffixes.select(
        (col("slot") + 1).alias("slot"), col("at").alias("before")
    )
    pairs = sorted_suffixes.join(previous, "slot").filter(
        "before.ranks[0] = at.ranks[0]"
    )
    pairs = pairs.select(
        "slot",
        lit(0).alias("common"),
        *(col(side).dropFields("ranks").alias(side) for side in ("before", "at")),
        *(col(side)["ranks"].alias(f"{side}_ranks") for side in ("before", "at")),
    )
    iterations = [materialize(_extend_common_prefix(pairs))]
    pending_doc_ids = (
        iterations[0]
        .filter("NOT settled")
        .select(explode(array("before.doc_id", "at.doc_id")).alias("doc_id"))
    )
    rank_lookup = suffixes.join(
        broadcast_if_small(materialize(pending_doc_ids.distinct())),
        "doc_id",
        "left_semi",
    )
    rank_lookup = materialize(rank_lookup.select("doc_id", "place", "ranks"))
    while (pairs := iterations[-1].filter("NOT settled")).count():
        for side in ("before", "at"):
            join_condition = expr(
                f"doc_id = {side}.doc_id AND place = {side}.place + common"
            )
            pairs = pairs.join(
                rank_lookup.toDF("doc_id", "place", f"{side}_ranks"), join_condition
            ).drop("doc_id", "place")
        iterations.append(materialize(_extend_common_prefix(pairs)))
    return reduce(
        DataFrame.union, (df.filter("settled").drop("settled") for df in iterations)
    )


def _extend_common_prefix(pairs: DataFrame) -> DataFrame:
    """Extend `common` by the largest power-of-two length with matching ranks. The step shrinks on each iteration."""
    matching_levels = "size(filter(zip_with(before_ranks, at_ranks, (ours, theirs) -> ours = theirs), same -> same))"
    min_suffix_length = "least(before.remaining, at.remaining)"
    return (
        pairs.selectExpr(
            "slot",
            "before",
            "at",
            "common",
            f"shiftleft(1L, {matching_levels}) div 2 AS step",
        )
        .selectExpr(
            "slot",
            "before",
            "at",
            "step",
            f"int(least(common + step, {min_suffix_length})) AS common",
        )
        .selectExpr(
            "slot",
            "before",
            "at",
            "common",
            f"step <= 1 OR common = {min_suffix_length} AS settled",
        )
    )

"""Mix data sources according to target weights, using only DataFrame operations.

Each source is first repeated for as many full epochs as its target allows. The remainder is filled by weighted
sampling without replacement (Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir", 2006): documents
are selected in order of an exponential key divided by their quality. Keys are hash-based, so results are reproducible.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    substr,
    try_divide,
    when,
    xxhash64,
)

from sensorlake.llm.frames import (
    broadcast_if_small,
    deduplicate_by_id,
    with_row_number,
    filter_by_ids,
    with_running_sum,
)
from sensorlake.session import checkpointed

SourceWeights = Callable[[Column, Column], Column]

_MIN_QUALITY = 1e-9


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> SourceWeights:
    """Assign weights by source name. The `None` key matches documents with a null source."""
    return lambda source, _: coalesce(
        *(when(source.eqNullSafe(name), weight) for name, weight in weights.items()),
        lit(default),
    )


def round_robin_weights(*weights: float) -> SourceWeights:
    """Assign weights round-robin to sources sorted by code point, with the null source last."""
    return lambda _, index: get(
        lit([float(weight) for weight in weights]), (index % len(weights)).cast("int")
    )


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))


def prose_share() -> Column:
    """Return the fraction of `text` that is letters or whitespace, which is low for markup, tables and symbols."""
    return try_divide(
        length(regexp_replace("text", r"[^a-z\s\p{L}\p{M}]+", "")), length("text")
    )


@dataclass(frozen=True)
class Mixture:
    """Configuration for mixing sources.

    `weights` maps a source's name and its index in sorted order to a weight. The total target is `budget` times the
    corpus size. Each source's target is capped at `max_epochs` times its size, and the excess is redistributed to the
    other sources by weight. `size` and `quality` return expressions over the document columns.
    """

    weights: SourceWeights
    budget: float = 1.0
    max_epochs: int = 3
    size: Callable[[], Column] = word_count
    quality: Callable[[], Column] = prose_share
    seed: int = 0


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each document's `doc_id`, `size`, `source_size`, source `target`, sampled size (`taken`) and `copies`.

    Documents are never split, so a source can miss its target by at most half a document. A null `source` is treated
    as a separate source. Null or empty text has size 0 and is never sampled. Null, negative or NaN weights count as 0,
    and documents with such a quality are sampled last. Ties are broken by id. Rows are deduplicated by `doc_id`, null
    ids are dropped, and other columns are ignored. Empty input returns no rows.
    """
    return _build_mix_plan(deduplicate_by_id(docs, "doc_id"), mixture)


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row as many times as `plan_mix` specifies, with all columns unchanged."""
    docs = deduplicate_by_id(docs, "doc_id")
    sampled_ids = (
        _build_mix_plan(docs, mixture)
        .filter("copies > 0")
        .select("doc_id", explode(sequence(lit(1), "copies")))
    )
    return filter_by_ids(docs, "doc_id", sampled_ids)


def _build_mix_plan(docs: DataFrame, mixture: Mixture) -> DataFrame:
    uniform = (
        shiftrightunsigned(xxhash64(lit(mixture.seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    keyed_df = docs.select(
        "doc_id",
        # Encode the source as a non-null join key that sorts by name, with the null source last.
        coalesce(concat(lit("0"), col("source").cast("string")), lit("1")).alias(
            "source"
        ),
        greatest(mixture.size().cast("long"), lit(0)).alias("size"),
        (-log(uniform) / _clamp_min(mixture.quality(), _MIN_QUALITY)).alias("key"),
    )
    keyed_df = checkpointed(keyed_df)
    cumulative_df = with_running_sum(
        keyed_df, "through", col("size"), ["source"], ["key", "doc_id"]
    )
    epochs = floor(try_divide("target", "source_size"))
    is_sampled = col("through") - col("size") / 2 < col("target") - epochs * col(
        "source_size"
    )
    return (
        cumulative_df.join(
            broadcast_if_small(_compute_source_targets(keyed_df, mixture)), "source"
        )
        .withColumn(
            "copies",
            when(col("size") > 0, epochs + is_sampled.cast("long")).otherwise(0),
        )
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "copies",
        )
    )


def _compute_source_targets(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each `source` with its `source_size` and a `target` allocated by water-filling.

    As the level (target per unit of weight) rises, sources reach their caps in order of cap-to-weight ratio. Assuming
    that all preceding sources are capped gives one lower bound on the level per source; the largest is the level.
    """
    sizes = checkpointed(docs.groupBy("source").agg(F.sum("size").alias("source_size")))
    source_name = when(col("source") != "1", substr("source", lit(2)))
    sources = with_row_number(sizes, "place", [], ["source"]).select(
        "source",
        "source_size",
        _clamp_min(mixture.weights(source_name, col("place")), 0.0).alias("weight"),
        (col("source_size") * mixture.max_epochs).alias("most"),
    )
    sources = checkpointed(sources)
    corpus_size, capacity = sources.selectExpr(
        "zeroifnull(sum(source_size))", "zeroifnull(sum(IF(weight > 0, most, 0)))"
    ).first()
    suffix_sums = sources.filter("weight > 0").withColumn(
        "order", -col("most") / col("weight")
    )
    for column in ("most", "weight"):
        suffix_sums = with_running_sum(
            suffix_sums, f"open_{column}", col(column), [], ["order", "source"]
        )
    lower_bound = (
        col("open_most") - capacity + float(corpus_size * mixture.budget)
    ) / col("open_weight")
    level = suffix_sums.agg(F.max(lower_bound)).first()[0] or 0.0
    target = least(col("weight") * level, col("most").cast("double"))
    return sources.select("source", "source_size", target.alias("target"))


def _clamp_min(value: Column, min_value: float) -> Column:
    return greatest(nanvl(value.cast("double"), lit(min_value)), lit(min_value))

"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Uses the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008):

- Prefix: with all sets in the same rarest-first order, similar sets must share a shingle in their prefixes.
- Length and position: the number of shingles remaining from that position bounds the size of a matching set. This
  bound is the posting's `reach`, and two postings match if each set's size is within the other's reach.
- Suffix: a few binary searches bound the suffix overlap before it is computed exactly.

A group of n near-duplicates has about n^2/2 similar pairs (links), but n - 1 are enough to connect it. Documents that
share a shingle are therefore compared with a single anchor first, then with other anchors while that prunes enough
candidates. Only then are the remaining cross-component pairs generated. No pair is verified twice.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from sensorlake.llm.components import find_component_roots
from sensorlake.llm.frames import (
    Materializer,
    broadcast_if_small,
    deduplicate_by_id,
    scratch_tables,
    with_group_totals,
    exclude_ids,
)
from sensorlake.llm.shingles import build_shingle_sets
from sensorlake.session import checkpointed

SHINGLE_WORDS = 5
THRESHOLD = 0.75
TILE_PARTS = 256
# Up to this many remaining pairs per posting, generating them all is cheaper than another round of anchors.
_PAIRS_PER_POSTING = 16
_SUFFIX_DEPTH = 2


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A document's shingle set contains every distinct
    sequence of `shingle_size` consecutive words; a shorter document forms a single shingle. Two documents are linked
    if their Jaccard similarity is greater than or equal to `threshold`. Null or blank text has an empty set and
    matches nothing. Rows are deduplicated by `doc_id`, null ids are dropped, and only `text` is compared. Empty
    input returns no rows.
    """
    return _compute_groups(deduplicate_by_id(docs, "doc_id"), threshold, shingle_size)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`, with all columns unchanged."""
    docs = deduplicate_by_id(docs, "doc_id")
    return exclude_ids(
        docs,
        "doc_id",
        _compute_groups(docs, threshold, shingle_size)
        .filter("component_id < doc_id")
        .select("doc_id"),
    )


def find_similar_pairs(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the links defined by `find_near_duplicate_groups` as `doc_id`, a larger `other_id` and `similarity`.

    Documents with identical shingle sets are paired with the smallest id among them, which represents them in all
    other pairs.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as materialize:
        join = _PrefixJoin(
            deduplicate_by_id(docs, "doc_id"), threshold, shingle_size, materialize
        )
        links = join.links(
            _find_cross_component_pairs(
                *join.contested(join.postings.withColumn("component", col("id")))
            )
        )
        duplicate_pairs = join.copies.select("first", "id", lit(1.0))
        return checkpointed(
            links.union(duplicate_pairs).toDF("doc_id", "other_id", "similarity")
        )


def _compute_groups(docs: DataFrame, threshold: float, shingle_size: int) -> DataFrame:
    with scratch_tables(docs.sparkSession, "jaccard") as materialize:
        join = _PrefixJoin(docs, threshold, shingle_size, materialize)
        roots = find_component_roots(
            join.links(_filter_candidate_pairs(join.postings, "anchor")).drop(
                "similarity"
            ),
            materialize,
        )
        prev_num_pairs = math.inf
        for attempt in itertools.count():
            postings, parts = join.contested(
                _with_component(join.postings, col("id"), roots)
            )
            num_postings, num_pairs = parts.selectExpr(
                "sum(members)", "sum(members / 2 * (holders - members))"
            ).first()
            if (
                not num_postings
                or not _PAIRS_PER_POSTING * num_postings
                < num_pairs
                < prev_num_pairs / 2
            ):
                break
            roots, prev_num_pairs = (
                _merged(
                    roots,
                    join.links(_sample_anchor_pairs(postings, attempt)),
                    materialize,
                ),
                num_pairs,
            )
        roots = _merged(
            roots, join.links(_find_cross_component_pairs(postings, parts)), materialize
        )
        groups = join.sets.select("id", "size").join(join.copies, "id", "left")
        groups = _with_component(groups, coalesce("first", "id"), roots)
        return checkpointed(
            groups.selectExpr(
                "id AS doc_id", "size AS n_shingles", "component AS component_id"
            )
        )


class _PrefixJoin:
    """Materialized intermediate tables for one prefix-filter join.

    `sets` has one row per document. `copies` maps each duplicate set to the smallest id with that set (`first`);
    these duplicates are excluded from the join. `postings` has one row per prefix token that could produce a link.
    `tried` holds the candidate pairs verified so far.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float,
        shingle_size: int,
        materialize: Materializer,
    ):
        if not 0 < threshold <= 1 or shingle_size < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingles need at least one word"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.stored = materialize
        self.tried: list[DataFrame] = []
        texts = docs.select(
            col("doc_id").cast("long").alias("id"),
            coalesce("text", lit("")).alias("text"),
        )
        self.sets = materialize(build_shingle_sets(texts, shingle_size, self.threshold))
        fingerprints = self.sets.filter("fingerprint IS NOT NULL").select(
            "id", "fingerprint"
        )
        canonical_ids = with_group_totals(
            fingerprints, ["fingerprint"], {"first": F.min("id")}, "id"
        )
        self.copies = materialize(
            canonical_ids.filter("first < id").select("id", "first")
        )
        candidate_sets = self.sets.filter("tokens IS NOT NULL").select(
            "id", "size", "tokens"
        )
        self.distinct_sets = materialize(
            candidate_sets.join(broadcast_if_small(self.copies), "id", "left_anti")
        )
        self.postings = materialize(self._postings())

    def _postings(self) -> DataFrame:
        numerator, denominator = self.threshold.as_integer_ratio()
        prefixes = self.distinct_sets.selectExpr(
            "id",
            "size",
            "size(tokens) AS shared",
            f"posexplode(slice(tokens, 1, size(tokens) - (size * {numerator} - 1) div {denominator})) AS (place, token)",
        )
        postings = prefixes.selectExpr(
            "token",
            "id",
            "size",
            "size - shared + place AS position",
            f"(shared - place) * {numerator + denominator}L div {numerator} - size AS reach",
        )
        aggs = {
            "holders": count("*"),
            "least_size": F.min("size"),
            "most_reach": F.max("reach"),
            # The document with the fewest shingles rarer than this token is the most likely to match all the others.
            "anchor": F.min(struct("position", "size", "id", "reach")),
        }
        return (
            with_group_totals(postings, ["token"], aggs, "id", having="holders > 1")
            .filter("size <= most_reach AND reach >= least_size")
            .select("token", "id", "size", "reach", "anchor")
        )

    def contested(self, postings: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the postings of tokens that span multiple components, and statistics per token and `component`."""
        parts = postings.groupBy("token", "component").agg(
            count("*").alias("members"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        aggs = {"holders": F.sum("members"), "parts": count("*")}
        parts = self.stored(
            with_group_totals(parts, ["token"], aggs, "component", having="parts > 1")
        )
        return (
            self.stored(
                postings.drop("anchor").join(parts, ["token", "component"], "left_semi")
            ),
            parts,
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Verify distinct pairs (`a`, `b`) not seen before and return those meeting the threshold, with `similarity`."""
        threshold = self.threshold
        for seen_pairs in self.tried:
            pairs = pairs.join(seen_pairs, ["a", "b"], "left_anti")
        self.tried.append(pairs := self.stored(pairs))
        for side in "ab":
            pairs = pairs.join(
                self.distinct_sets.toDF(side, f"size_{side}", f"tokens_{side}"), side
            )
        scored_pairs = pairs.mapInArrow(
            lambda batches: _verify_candidate_pairs(batches, threshold),
            "a long, b long, similarity double",
        )
        return self.stored(scored_pairs.filter("similarity IS NOT NULL"))


def _with_component(rows: DataFrame, node: Column, roots: DataFrame) -> DataFrame:
    joined_df = rows.join(
        broadcast_if_small(roots.toDF("node", "root")), node == col("node"), "left"
    )
    return joined_df.withColumn("component", coalesce("root", node)).drop(
        "node", "root"
    )


def _merged(roots: DataFrame, links: DataFrame, materialize: Materializer) -> DataFrame:
    return (
        find_component_roots(roots.union(links.drop("similarity")), materialize)
        if links.count()
        else roots
    )


def _passes_length_and_position_filters(other_column: str) -> Column:
    """Return the length and position filter predicate between a row and the struct in `other_column`."""
    return expr(f"size <= {other_column}.reach AND {other_column}.size <= reach")


def _filter_candidate_pairs(postings: DataFrame, other_column: str) -> DataFrame:
    """Pair each posting with the one in `other_column` and return the distinct id pairs that pass the filters."""
    return (
        postings.filter(
            _passes_length_and_position_filters(other_column)
            & (col("id") != col(f"{other_column}.id"))
        )
        .select(
            least("id", f"{other_column}.id").alias("a"),
            greatest("id", f"{other_column}.id").alias("b"),
        )
        .distinct()
    )


def _sample_anchor_pairs(postings: DataFrame, seed: int) -> DataFrame:
    """Return candidate pairs using a random anchor per token.

    A random anchor is likely to belong to a large group, even if the initial anchor was an outlier.
    """
    random_anchor = F.min(
        struct(xxhash64(lit(seed), "id"), "id", "size", "reach", "component")
    )
    anchored_df = with_group_totals(
        postings, ["token"], {"anchor": random_anchor}, "id"
    )
    return _filter_candidate_pairs(
        anchored_df.filter("component != anchor.component"), "anchor"
    )


def _find_cross_component_pairs(postings: DataFrame, parts: DataFrame) -> DataFrame:
    """Return all candidate pairs whose postings belong to different components.

    Each token's per-component statistics (`parts`) are matched first, split into tiles if there are many. Postings
    are then joined in one side at a time, so a large component is never expanded if the filters prune it.
    """
    num_tiles = ceil(col("parts") / TILE_PARTS)
    tile_ids = explode(sequence(lit(0), num_tiles - 1)).alias("tile")
    replicated_parts = parts.select(
        "token", tile_ids, struct("component", "size", "reach").alias("other")
    )
    return _filter_candidate_pairs(
        parts.withColumn("tile", pmod(xxhash64("component"), num_tiles))
        .join(replicated_parts, ["token", "tile"])
        .filter(
            expr("component < other.component")
            & _passes_length_and_position_filters("other")
        )
        .select("token", "component", "other")
        .join(postings, ["token", "component"])
        .filter(_passes_length_and_position_filters("other"))
        .select(
            "token", "other.component", struct("id", "size", "reach").alias("partner")
        )
        .join(postings, ["token", "component"]),
        "partner",
    )


def _verify_candidate_pairs(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = (batch[f"size_{side}"].to_pylist() for side in "ab")
        tokens = (
            (token_list.values.to_numpy() for token_list in batch[f"tokens_{side}"])
            for side in "ab"
        )
        similarities = [
            _jaccard_similarity(*pair, threshold) for pair in zip(*tokens, *sizes)
        ]
        yield batch.select(["a", "b"]).append_column(
            "similarity", pa.array(similarities, pa.float64())
        )


def _jaccard_similarity(
    x: np.ndarray, y: np.ndarray, size_x: int, size_y: int, threshold: Fraction
) -> float | None:
    """Return the Jaccard similarity of two sets from their sorted shared tokens, or None if below the threshold."""
    min_overlap = math.ceil((size_x + size_y) * threshold / (1 + threshold))
    last_prefix_token = min(
        x[-math.ceil(size_x * threshold)], y[-math.ceil(size_y * threshold)]
    )
    split_x = x.searchsorted(last_prefix_token, "right")
    split_y = y.searchsorted(last_prefix_token, "right")
    overlap = len(np.intersect1d(x[:split_x], y[:split_y], assume_unique=True))
    x, y = x[split_x:], y[split_y:]
    if overlap + _overlap_upper_bound(x, y, _SUFFIX_DEPTH) < min_overlap:
        return None
    overlap += len(np.intersect1d(x, y, assume_unique=True))
    return overlap / (size_x + size_y - overlap) if overlap >= min_overlap else None


def _overlap_upper_bound(x: np.ndarray, y: np.ndarray, depth: int) -> int:
    """Return the suffix filter's upper bound on the overlap of two sorted token arrays.

    Both are split recursively at the median token of `y`. The overlap on each side cannot exceed the shorter slice.
    """
    if depth == 0 or not len(x) or not len(y):
        return min(len(x), len(y))
    middle = len(y) // 2
    split_x = int(x.searchsorted(y[middle]))
    pivot_match = int(split_x < len(x) and x[split_x] == y[middle])
    left_bound = _overlap_upper_bound(x[:split_x], y[:middle], depth - 1)
    return (
        left_bound
        + pivot_match
        + _overlap_upper_bound(x[split_x + pivot_match :], y[middle + 1 :], depth - 1)
    )

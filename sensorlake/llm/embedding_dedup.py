"""Near-duplicate vector detection using cross-polytope LSH, verified by cosine similarity.

Exact duplicates are collapsed first using a 128-bit digest. Bucket collisions are then computed on ids alone, and
vectors are shuffled only to buckets with a collision. Large buckets are split into tiles, each compared with one matrix
multiplication. Tiles emit link counts and spanning stars instead of pairs, and a pair is counted only in the first hash
table where it collides. To identify that table, each tile rehashes its matched vectors, because in a large corpus the
bucket ids would take more space than the vectors themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from sensorlake.llm.components import find_component_roots, find_local_roots
from sensorlake.llm.cross_polytope import (
    CrossPolytopeHash,
    l2_normalize,
    probes_home_bucket,
)
from sensorlake.llm.frames import (
    Materializer,
    broadcast_if_small,
    deduplicate_by_id,
    scratch_tables,
    with_group_totals,
)
from sensorlake.llm.tasks import sizes_to_offsets, ship_package_to_executors
from sensorlake.session import checkpointed

TILE_VECTORS = 512
_PAIRS_PER_BATCH = 200_000
# The highest-cardinality column comes first: Spark sorts much faster when the first key resolves the comparison.
_BUCKET_KEYS = ["bucket", "table", "dimension", "label"]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    label_column: str | None = None,
    recall: float = 0.995,
    probes: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per `vec_id` with `n_links` (the number of linked vectors), `component_id` (the minimum id in its
    component) and `kept`.

    Two `embedding`s are linked if they collide and their cosine similarity is at least `threshold`. A pair exactly at
    the threshold is found with probability `recall`, more similar pairs with higher probability, and exact duplicates
    always. With `label_column`, only vectors with the same non-null label are compared. Vectors of different dimensions
    are never compared. A vector that is null, empty or zero, or has a null or non-finite element, has no links.

    Rows with a null `vec_id` are dropped, the rest are deduplicated by `vec_id`, and other columns are ignored. Empty
    input produces no rows.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    ship_package_to_executors(embeddings.sparkSession)
    rows = deduplicate_by_id(embeddings, "vec_id").select(
        col("vec_id").cast("long").alias("id"),
        (col(label_column).cast("string") if label_column else lit("")).alias("label"),
        size("embedding").alias("dimension"),
        col("embedding").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_rows = rows.filter(
        col("label").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )

    with scratch_tables(embeddings.sparkSession, "vectors") as materialize:
        digest_columns = {
            "high": xxhash64("label", "vector"),
            "low": xxhash64("vector", "label"),
        }
        digests = materialize(valid_rows.withColumns(digest_columns).drop("vector"))
        aggs = {"first": F.min("id"), "copies": count("*")}
        duplicates = with_group_totals(
            digests.select("id", *digest_columns),
            list(digest_columns),
            aggs,
            "id",
            having="copies > 1",
        )
        duplicates = broadcast_if_small(materialize(duplicates.drop(*digest_columns)))
        distinct = (
            _with_exact_duplicates(valid_rows, duplicates)
            .filter("id = first")
            .drop("first", "copies")
        )
        largest_group = (
            digests.groupBy("label", "dimension")
            .count()
            .agg(F.max(struct("count", "dimension")))
            .first()[0]
        )
        family = CrossPolytopeHash.planned(
            *(largest_group or (0, 1)), threshold, recall, probes, seed
        )
        schema = "id long, label string, dimension int, buckets array<long>"
        hashed = materialize(
            distinct.mapInArrow(lambda batches: _with_buckets(batches, family), schema)
        )

        vectors = _with_exact_duplicates(rows, duplicates).select(
            "id", "copies", "vector"
        )
        tile_links = _build_tiles(
            vectors, _find_bucket_collisions(hashed, family.probes, materialize)
        ).mapInArrow(
            lambda batches: _compute_tile_links(batches, family, threshold),
            "id long, least long, links long",
        )
        tile_links = materialize(tile_links)
        link_counts = tile_links.groupBy(col("id").alias("first")).agg(
            F.sum("links").alias("links")
        )
        roots = find_component_roots(
            tile_links.filter("least < id").select("id", "least"), materialize
        ).toDF("first", "root")
        components = broadcast_if_small(
            materialize(link_counts.join(roots, "first", "left"))
        )
        result = (
            _with_exact_duplicates(rows.select("id"), duplicates)
            .join(components, "first", "left")
            .selectExpr(
                "id",
                "copies - 1 + zeroifnull(links) AS n_links",
                "coalesce(root, first) AS component_id",
            )
            .selectExpr(
                "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
            )
        )
        return checkpointed(result)


def _with_exact_duplicates(rows: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add the minimum id (`first`) and size (`copies`) of each row's exact-duplicate group.

    `duplicates` lists only vectors that occur more than once.
    """
    defaults = {"first": coalesce("first", "id"), "copies": coalesce("copies", lit(1))}
    return rows.join(duplicates, "id", "left").withColumns(defaults)


def _with_buckets(
    batches: Iterable[pa.RecordBatch], family: CrossPolytopeHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * (
            family.tables * family.probes
        )
        buckets = pa.ListArray.from_arrays(
            offsets, _hash_to_buckets(batch["vector"], family).ravel()
        )
        yield batch.drop_columns("vector").append_column("buckets", buckets)


def _hash_to_buckets(vectors: pa.ListArray, family: CrossPolytopeHash) -> np.ndarray:
    """Hash vectors of mixed dimensions to bucket ids indexed by (vector, table, probe)."""
    dimensions = vectors.value_lengths().to_numpy()
    buckets = np.empty((len(vectors), family.tables, family.probes), np.int64)
    for dimension in np.unique(dimensions).tolist():
        indices = np.flatnonzero(dimensions == dimension)
        batch_size = family.rows_at_once(dimension)
        for rows in np.split(indices, range(batch_size, len(indices), batch_size)):
            buckets[rows] = family.buckets(
                l2_normalize(
                    vectors.take(rows).flatten().to_numpy().reshape(-1, dimension)
                )
            )
    return buckets


def _find_bucket_collisions(
    hashed: DataFrame, probes: int, materialize: Materializer
) -> DataFrame:
    """Return the probes of each bucket that is one vector's home bucket and is also probed by another vector.

    Each row includes the bucket's total probe count (`visitors`) and home probe count (`hosts`).
    """
    probe_rows = hashed.selectExpr(
        "id", "label", "dimension", "posexplode(buckets) AS (place, bucket)"
    ).selectExpr(
        "label",
        "dimension",
        f"place div {probes} AS table",
        "bucket",
        "id",
        f"place % {probes} = 0 AS home",
    )
    home_buckets = (
        probe_rows.filter("home")
        .groupBy(*_BUCKET_KEYS)
        .agg(F.min("id").alias("first_host"))
    )
    collisions = materialize(
        probe_rows.join(materialize(home_buckets), _BUCKET_KEYS).filter(
            "id != first_host"
        )
    )
    representatives = collisions.select(
        *_BUCKET_KEYS, "first_host", lit(True)
    ).distinct()
    aggs = {"visitors": count("*"), "hosts": count_if("home")}
    return with_group_totals(
        collisions.select(*_BUCKET_KEYS, "id", "home").union(representatives),
        _BUCKET_KEYS,
        aggs,
        "id",
    )


def _build_tiles(vectors: DataFrame, collisions: DataFrame) -> DataFrame:
    """Return one row per tile, with its `table` and up to roughly 2 * `TILE_VECTORS` `members`.

    Within a bucket, every query (a vector that probes it) is compared with every candidate (a vector whose home bucket
    it is). Queries are hash-partitioned into the rows of a tile grid and candidates into its columns.
    """
    height, width = (
        ceil(col(count_column) / TILE_VECTORS) for count_column in ("visitors", "hosts")
    )
    row = pmod(xxhash64("id"), height)
    column = pmod(xxhash64("id"), width)
    query_tiles = sequence(row * width, row * width + width - 1)
    candidate_tiles = when(
        col("home"), sequence(column, height * width - 1, width)
    ).otherwise(array())
    member = struct(
        "id",
        "copies",
        "vector",
        (floor(col("tile") / width) == row).alias("visits"),
        (col("home") & (col("tile") % width == column)).alias("hosts"),
    )
    return (
        collisions.join(vectors, "id")
        .withColumn("tile", explode(array_union(query_tiles, candidate_tiles)))
        .groupBy(*_BUCKET_KEYS, "tile")
        .agg(collect_list(member).alias("members"))
        .select("table", "members")
    )


def _compute_tile_links(
    batches: Iterable[pa.RecordBatch], family: CrossPolytopeHash, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each linked vector's partial link count (`links`) and local root (`least`) per batch of tiles."""
    for batch in batches:
        members = batch["members"].flatten()
        ids = members.field("id").to_numpy()
        copies = members.field("copies").to_numpy()
        for query_idx, candidate_idx, table in _iter_similar_pairs(batch, threshold):
            matched_idx = np.flatnonzero(
                np.bincount(np.concatenate([query_idx, candidate_idx]))
            )
            bucket_rows = np.zeros(len(members), np.intp)
            _, unique_idx, bucket_rows[matched_idx] = np.unique(
                ids[matched_idx], return_index=True, return_inverse=True
            )
            buckets = _hash_to_buckets(
                members.field("vector").take(matched_idx[unique_idx]), family
            )
            is_first = _is_first_collision(
                buckets, bucket_rows[query_idx], bucket_rows[candidate_idx], table
            )
            query_idx = query_idx[is_first]
            candidate_idx = candidate_idx[is_first]
            linked_ids, roots = find_local_roots(ids[query_idx], ids[candidate_idx])
            link_counts = np.zeros(len(linked_ids), np.int64)
            np.add.at(
                link_counts,
                np.searchsorted(linked_ids, ids[query_idx]),
                copies[candidate_idx],
            )
            np.add.at(
                link_counts,
                np.searchsorted(linked_ids, ids[candidate_idx]),
                copies[query_idx],
            )
            yield pa.record_batch(
                {"id": linked_ids, "least": roots, "links": link_counts}
            )


def _is_first_collision(
    buckets: np.ndarray,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    table: np.ndarray,
) -> np.ndarray:
    """Return a mask that selects only the first collision of each pair.

    A pair can collide in both directions within its table, and in earlier tables. `buckets` must be in vector id order.
    """
    is_first = (query_idx < candidate_idx) | ~probes_home_bucket(
        buckets[candidate_idx, table], buckets[query_idx, table]
    )
    for earlier_table in range(table.max(initial=0)):
        pair_idx = np.flatnonzero(is_first & (table > earlier_table))
        left = buckets[query_idx[pair_idx], earlier_table]
        right = buckets[candidate_idx[pair_idx], earlier_table]
        is_first[pair_idx] = ~(
            probes_home_bucket(left, right) | probes_home_bucket(right, left)
        )
    return is_first


def _iter_similar_pairs(
    tiles: pa.RecordBatch, threshold: float
) -> Iterator[np.ndarray]:
    """Yield size-bounded batches of pairs whose cosine similarity is at least `threshold`.

    Each batch has three rows: query index, candidate index and hash table. Indices refer to the flattened members.
    """
    members = tiles["members"].flatten()
    tile_offsets = sizes_to_offsets(tiles["members"].value_lengths().to_numpy())
    values = members.field("vector").flatten().to_numpy()
    value_offsets = sizes_to_offsets(members.field("vector").value_lengths().to_numpy())
    is_query, is_candidate = (
        members.field(role).to_numpy(zero_copy_only=False)
        for role in ("visits", "hosts")
    )
    buffer, n_buffered = [], 0
    for table, start, stop in zip(
        tiles["table"].to_pylist(), tile_offsets, tile_offsets[1:]
    ):
        vectors = l2_normalize(
            values[value_offsets[start] : value_offsets[stop]].reshape(stop - start, -1)
        )
        query_idx = np.flatnonzero(is_query[start:stop])
        candidate_idx = np.flatnonzero(is_candidate[start:stop])
        rows, columns = np.nonzero(
            (vectors[query_idx] @ vectors[candidate_idx].T >= threshold)
            & (query_idx[:, None] != candidate_idx)
        )
        buffer.append(
            np.array(
                [
                    start + query_idx[rows],
                    start + candidate_idx[columns],
                    np.full(len(rows), table),
                ]
            )
        )
        n_buffered += len(rows)
        if n_buffered >= _PAIRS_PER_BATCH or stop == tile_offsets[-1]:
            yield np.concatenate(buffer, axis=1)
            buffer, n_buffered = [], 0

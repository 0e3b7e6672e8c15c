"""Spatial clustering of nearby devices into sites, so their readings can be compared or correlated."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    min_by,
    radians,
    shiftright,
    sin,
    struct,
    when,
)

from sensorlake.operators.geography import has_coordinates
from sensorlake.operators.skew import Lookup, join_lookup
from sensorlake.session import checkpointed

EARTH_RADIUS_METRES = 6_371_000

_AXES = ("x", "y", "z")
# A cell's three grid coordinates are packed into one long.
_AXIS_BITS = 20
MIN_SITE_RADIUS_METRES = 25
# Positions are compared pairwise in boxes that contain at most this many.
_SMALL_BOX_THRESHOLD = 32
_MIN_BOX_METRES = 1e-4
# Connected components are computed within tiles 2^8 cells wide, then within progressively larger tiles.
_TILE_BITS = range(8, _AXIS_BITS + 1, 4)


def cluster_channels_into_sites(
    channels: DataFrame, radius_metres: float = 500
) -> DataFrame:
    """Group channels into sites by single-linkage clustering with a distance threshold of `radius_metres`.

    Positions are bucketed into a 3D grid, which avoids special cases at the poles and the antimeridian. All channels
    in a cell are within the radius of each other, so cells are the graph's vertices and a hotspot is a single vertex.
    The site ID is the site's minimum channel ID. Channels without valid coordinates get a null site.
    """
    if radius_metres < MIN_SITE_RADIUS_METRES:
        raise ValueError(f"the radius must be at least {MIN_SITE_RADIUS_METRES} metres")
    chord_length = (
        2
        * EARTH_RADIUS_METRES
        * math.sin(min(radius_metres / EARTH_RADIUS_METRES, math.pi) / 2)
    )
    side_length = 0.999 * chord_length / math.sqrt(len(_AXES))
    channel_cells = _to_cartesian(channels).withColumn(
        "cell", _pack_cell_id([floor(col(axis) / side_length) for axis in _AXES])
    )
    positions = checkpointed(
        channel_cells.groupBy("cell", *_AXES).agg(
            F.min("channel_id").alias("position_id")
        )
    )
    components = _find_connected_components(
        _find_linked_cells(positions, side_length, chord_length)
    )
    members = checkpointed(
        join_lookup(
            channel_cells.select("channel_id", "cell"),
            components,
            ["cell"],
            "left",
            spread_by="channel_id",
        ).select("channel_id", coalesce("group", "cell").alias("group"))
    )
    sites = members.groupBy("group").agg(
        F.min("channel_id").alias("site_id"), count("*").alias("site_size")
    )
    site_assignments = join_lookup(
        members, sites, ["group"], spread_by="channel_id"
    ).drop("group")
    return channels.select("channel_id").join(site_assignments, "channel_id", "left")


def _to_cartesian(channels: DataFrame) -> DataFrame:
    """Convert valid channel locations to Cartesian coordinates in metres, offset to be non-negative."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    unit_vector = (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
    return channels.filter(
        has_coordinates() & (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    ).select(
        "channel_id",
        *(
            ((1 + coord) * EARTH_RADIUS_METRES).alias(axis)
            for axis, coord in zip(_AXES, unit_vector)
        ),
    )


def _pack_cell_id(indexes: list[Column]) -> Column:
    return reduce(lambda acc, index: acc * 2**_AXIS_BITS + index, indexes)


def _unpack_cell_id(cell_col: str) -> list[Column]:
    return [
        shiftright(cell_col, i * _AXIS_BITS).bitwiseAND(2**_AXIS_BITS - 1)
        for i in range(len(_AXES))
    ]


def _compute_bounding_boxes(positions: DataFrame, *keys: str) -> DataFrame:
    """Compute an `extent` struct per `box` with its position count, bounds and a representative position."""
    extent = struct(
        "cell",
        "box",
        count("*").alias("size"),
        *(min_by(axis, "position_id").alias(axis) for axis in _AXES),
        *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
    )
    return positions.groupBy("cell", "box", *keys).agg(extent.alias("extent"))


def _box_id(side_length: float, is_singleton: Column) -> Column:
    """Return the ID of the grid cube containing a position, made unique to that position if `is_singleton`."""
    grid_coords = (floor(col(axis) / side_length).alias(axis) for axis in _AXES)
    return struct(
        *grid_coords, when(is_singleton, col("position_id")).alias("position_id")
    )


def _find_candidate_cell_pairs(cells: DataFrame) -> DataFrame:
    """Find candidate pairs `a`, `b` by self-joining on blocks four cells wide. Neighbours are at most two cells apart."""
    block_cols = [f"block_{axis}" for axis in _AXES]
    left_df = right_df = cells
    for block_col, index in zip(block_cols, _unpack_cell_id("cell")):
        left_df = left_df.withColumn(block_col, floor(index / 4))
        right_df = right_df.withColumn(
            block_col, explode(array(floor((index - 2) / 4), floor((index + 2) / 4)))
        )
    left_df = left_df.select(col("extent").alias("a"), *block_cols)
    return left_df.join(
        right_df.select(col("extent").alias("b"), *block_cols), block_cols
    ).filter("a.cell < b.cell")


def _find_linked_cells(
    positions: DataFrame, side_length: float, max_distance: float
) -> DataFrame:
    """Return the edges (`first`, `second`) between cells whose closest positions are at most `max_distance` apart.

    Most pairs are resolved by their representative positions or bounding boxes. The rest are subdivided into smaller
    boxes and re-evaluated, which avoids a full pairwise comparison of two dense cells.
    """
    a, b = col("a"), col("b")
    distance_sq = sum((a[axis] - b[axis]) ** 2 for axis in _AXES)
    min_distance_sq = sum(
        greatest(
            a[f"min_{axis}"] - b[f"max_{axis}"],
            b[f"min_{axis}"] - a[f"max_{axis}"],
            lit(0.0),
        )
        ** 2
        for axis in _AXES
    )
    pair_cols = (
        a["cell"].alias("first"),
        b["cell"].alias("second"),
        a,
        b,
        (distance_sq <= max_distance**2).alias("linked"),
    )

    positions = positions.withColumn("box", _box_id(side_length, lit(False)))
    candidates = _find_candidate_cell_pairs(_compute_bounding_boxes(positions))
    edge_dfs = []
    while True:
        evaluated_pairs = checkpointed(
            candidates.filter(min_distance_sq <= max_distance**2).select(*pair_cols)
        )
        edge_dfs.append(
            evaluated_pairs.filter("linked").select("first", "second").distinct()
        )
        unresolved_pairs = evaluated_pairs.join(
            edge_dfs[-1], ["first", "second"], "left_anti"
        )
        boxes_to_split = Lookup(
            unresolved_pairs.select(inline(array(a, b)))
            .select("box", "size")
            .distinct(),
            ["box"],
        )
        if boxes_to_split.size == 0:
            return reduce(DataFrame.union, edge_dfs)
        side_length /= 4
        is_singleton = (col("size") <= _SMALL_BOX_THRESHOLD) | lit(
            side_length < _MIN_BOX_METRES
        )
        positions = checkpointed(
            boxes_to_split.join(positions, spread_by="position_id")
            .withColumns(
                {"parent": col("box"), "box": _box_id(side_length, is_singleton)}
            )
            .drop("size")
        )
        child_boxes = _compute_bounding_boxes(positions, "parent").select(
            "parent", "extent"
        )
        candidates = (
            unresolved_pairs.select(
                a["box"].alias("parent_a"), b["box"].alias("parent_b")
            )
            .join(child_boxes.toDF("parent_a", "a"), "parent_a")
            .join(child_boxes.toDF("parent_b", "b"), "parent_b")
        )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `cell` in `edges` with a `group`, the minimum cell ID in its connected component.

    Components are computed per tile, whose size bounds its edge count. Cross-tile edges then connect whole
    components and are resolved at the next tile size, so the number of passes is independent of the graph's diameter.
    """

    def label_tile_components(tile_edges: pa.Table) -> pa.Table:
        cells, endpoints = np.unique(
            np.column_stack([tile_edges["first"], tile_edges["second"]]),
            return_inverse=True,
        )
        endpoints = endpoints.reshape(-1, 2)
        parent = np.arange(len(cells))
        while (parent[endpoints[:, 0]] != parent[endpoints[:, 1]]).any():
            np.minimum.at(
                parent, parent[endpoints].max(axis=1), parent[endpoints].min(axis=1)
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        return pa.table({"cell": cells, "group": cells[parent]})

    def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
        joined_df = df.join(labels.toDF(column, "_wider"), column, "left")
        return joined_df.withColumn(column, coalesce("_wider", column)).drop("_wider")

    vertices = edges.select(explode(array("first", "second")).alias("cell")).distinct()
    components = vertices.withColumn("group", col("cell"))
    for bits in _TILE_BITS:
        first_tile, second_tile = (
            _pack_cell_id(
                [shiftright(index, bits) for index in _unpack_cell_id(endpoint)]
            )
            for endpoint in ("first", "second")
        )
        intra_tile_edges = edges.filter(first_tile == second_tile).withColumn(
            "tile", first_tile
        )
        labels = checkpointed(
            intra_tile_edges.groupBy("tile").applyInArrow(
                label_tile_components, "cell long, group long"
            )
        )
        components = relabel(components, "group", labels)
        cross_tile_edges = edges.filter(first_tile != second_tile)
        if cross_tile_edges.isEmpty():
            break
        edges = checkpointed(
            relabel(
                relabel(cross_tile_edges, "first", labels), "second", labels
            ).distinct()
        )
    return components

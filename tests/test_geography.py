"""Tests for site clustering (checked against pairwise great-circle distances) and regional averages."""

import numpy as np
import pytest

from sensorlake.operators import geography, sites
from sensorlake.sources.tables import read_table
from tests.builders import NOW, sorted_values, make_reading, values

METRES_PER_DEGREE = np.radians(1) * sites.EARTH_RADIUS_METRES


def brute_force_sites(positions):
    """Cluster (channel_id, latitude, longitude) rows by pairwise distance and return (channel ID, site ID, site size) tuples."""
    valid_positions = sorted(
        row
        for row in positions
        if None not in row
        and row[1:] != (0, 0)
        and abs(row[1]) <= 90
        and abs(row[2]) <= 180
    )
    latitude, longitude = np.radians(
        np.array([row[1:] for row in valid_positions], float)
    ).T[:, :, None]
    haversine = np.sin((latitude - latitude.T) / 2) ** 2
    haversine += (
        np.cos(latitude)
        * np.cos(latitude.T)
        * np.sin((longitude - longitude.T) / 2) ** 2
    )
    adjacency = (
        2 * sites.EARTH_RADIUS_METRES * np.arcsin(np.sqrt(haversine.clip(0, 1))) <= 500
    )
    site_by_channel = {}
    for index, (channel_id, *_) in enumerate(valid_positions):
        if channel_id not in site_by_channel:
            component, frontier = {index}, [index]
            while frontier := list(
                set(adjacency[frontier].any(axis=0).nonzero()[0]) - component
            ):
                component.update(frontier)
            site_by_channel |= {
                valid_positions[member][0]: (channel_id, len(component))
                for member in component
            }
    return sorted(
        (row[0], *site_by_channel.get(row[0], (None, None))) for row in positions
    )


def assert_sites_match(channels):
    expected = brute_force_sites(
        values(channels, "channel_id", "latitude", "longitude")
    )
    assert sorted_values(sites.cluster_channels_into_sites(channels)) == expected
    return {row[2] for row in expected}


def make_channels_at(make, positions):
    rounded = (
        [None if coord is None else f"{coord:.8f}" for coord in position]
        for position in positions
    )
    return make.channels(
        *(
            {"latitude": latitude, "longitude": longitude}
            for latitude, longitude in rounded
        )
    )


def test_sites_match_brute_force_on_sample_channels(spark, data_root):
    assert_sites_match(read_table(spark, str(data_root / "sf0.1"), "channels"))


def test_sites_span_antimeridian_and_pole_and_exclude_invalid_coordinates(make):
    positions = [
        (10, 179.999),
        (10, -179.999),
        (10, 180),
        (10, -180),
        (89.999, 0),
        (89.999, 180),
        (90, 77),
    ]
    positions += [(0, 0), (None, 5), (5, None), (91, 0), (0, 181), (0, 0.001)]
    positions += [
        (20, 20),
        (20 + 499.9 / METRES_PER_DEGREE, 20),
        (20 - 500.1 / METRES_PER_DEGREE, 20),
    ]
    assert assert_sites_match(make_channels_at(make, positions)) == {None, 1, 2, 3, 4}


def test_transitively_connected_channels_form_one_site_across_tiles(make):
    offsets = np.random.default_rng(1).permutation(3000) * 490 / METRES_PER_DEGREE
    assert assert_sites_match(
        make_channels_at(make, [(1 + offset, 30) for offset in offsets])
    ) == {3000}


def test_dense_clusters_merge_only_within_radius(make, any_limits):
    rng = np.random.default_rng(6)
    positions = list(rng.uniform(0, 9000, (300, 2)) / METRES_PER_DEGREE + [45, 7])
    for longitude, gap_metres in ((1, 499.5), (2, 500.5)):
        along = rng.uniform(0, 300, 400)
        across = np.repeat([0, gap_metres], 200)
        diagonal = np.column_stack([along + across, along - across]) / np.sqrt(2)
        positions += list(diagonal / METRES_PER_DEGREE + [0, longitude])
    assert {200, 400} <= assert_sites_match(make_channels_at(make, positions))


def test_rejects_radius_below_grid_resolution(make):
    with pytest.raises(ValueError, match="radius"):
        sites.cluster_channels_into_sites(make.channels(), radius_metres=1)


def test_channels_are_weighted_equally_within_grid_cell(make, any_limits):
    channels = make.channels(
        {
            "latitude": -0.5,
            "longitude": 0,
            "field2_name": " TEMPERATURE ",
            "field3_name": "temperature",
        },
        {"latitude": -1, "longitude": 0.9, "field1_name": "Temperature"},
        {"latitude": 0, "longitude": 0, "field1_name": "Temperature"},
    )
    readings = make.readings(
        *[make_reading(field2=10, field3=99)] * 3,
        make_reading(NOW, 20, 2),
        make_reading(NOW, 99, 3),
    )
    assert values(
        geography.compare_regions(channels, readings).drop("reading_date")
    ) == [(-1, 0, 2, 15, 10, 20)]

"""Tests for the two spatial operators against brute-force pairwise distances."""

import numpy as np
import pytest

from raincheck.operators.frames import create_local_dataframe
from raincheck.operators.nearest import find_nearest_sites
from raincheck.operators.proximity import cluster_by_proximity
from tests.support import assert_same_rows, collect_rows

POSITION_SCHEMA = "latitude double, longitude double"


def generate_random_points(rng, count, latitude, longitude, stddev):
    latitudes = np.clip(latitude + rng.normal(0, stddev, count), -90, 90)
    longitudes = (
        longitude
        + rng.normal(0, stddev, count) / max(np.cos(np.radians(latitude)), 1e-5)
        + 180
    ) % 360 - 180
    return list(zip(latitudes.tolist(), longitudes.tolist()))


def haversine_distances_km(sources, targets):
    (lat_a, lon_a), (lat_b, lon_b) = (
        np.array(sources).T[:, :, None],
        np.array(targets).T[:, None, :],
    )
    lon_term = (
        np.cos(np.radians(lat_a))
        * np.cos(np.radians(lat_b))
        * np.sin(np.radians(lon_b - lon_a) / 2) ** 2
    )
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(
                np.minimum(np.sin(np.radians(lat_b - lat_a) / 2) ** 2 + lon_term, 1)
            )
        )
    )


@pytest.mark.parametrize("crowd", [1000, 8])
def test_nearest_site_in_city_at_antimeridian_and_at_pole(spark, crowd):
    rng = np.random.default_rng(0)
    centres = [(39.5, -119.8), (-17.0, 180.0), (90.0, 0.0)]
    sites = [
        point
        for centre in centres
        for point in generate_random_points(rng, 12, *centre, 0.3)
    ]
    sites = [point for point in sites if point[0] < 90] + generate_random_points(
        rng, 300, 39.5, -119.8, 0.01
    )
    sites += sites[-20:]
    places = [
        point
        for centre in centres
        for point in generate_random_points(rng, 150, *centre, 0.5)
    ] + sites[-30:]

    distances = haversine_distances_km(places, sites)
    expected = [
        (place_id, int(row.argmin()), float(row.min()))
        for place_id, row in enumerate(distances)
        if row.min() <= 50
    ]
    assert 0 < len(expected) < len(places)

    invalid_points = [(None, 0.0), (float("nan"), -119.8), (39.5, 240.2)]
    input_dfs = (
        create_local_dataframe(
            spark,
            [
                (point_id, *point)
                for point_id, point in enumerate(points + invalid_points)
            ],
            f"{name} int, {POSITION_SCHEMA}",
        )
        for name, points in (("place", places), ("site", sites))
    )
    assert_same_rows(
        collect_rows(find_nearest_sites(*input_dfs, radius_km=50, crowd=crowd)),
        expected,
    )


def test_proximity_clustering_handles_dense_points_chains_and_radius_boundary(spark):
    rng = np.random.default_rng(0)
    deg_per_metre = np.degrees(1 / 6_371_000)
    positions_by_label = {
        "scattered": generate_random_points(
            rng, 400, 39.5, -119.8, 700 * deg_per_metre
        ),
        "date line": generate_random_points(rng, 60, 60.0, 180.0, 200 * deg_per_metre),
        "pile": [(39.5, -119.8)] * 300
        + generate_random_points(
            rng, 300, 39.5 + 130 * deg_per_metre, -119.8, 8 * deg_per_metre
        ),
        "chain": [(10 + 99.99 * deg_per_metre * step, 20.0) for step in range(20)],
        "near miss": [(10 + 100.01 * deg_per_metre * step, 20.0) for step in range(20)],
    }
    points, expected = [], []
    for label, positions in positions_by_label.items():
        ids = len(points) + np.arange(len(positions))
        points += [
            (int(point_id), label, *position)
            for point_id, position in zip(ids, positions)
        ]
        adjacency, cluster_ids = (
            haversine_distances_km(positions, positions) <= 0.1,
            ids,
        )
        for _ in positions:
            cluster_ids = np.where(adjacency, cluster_ids, cluster_ids.max()).min(
                axis=1
            )
        expected += [
            (int(point_id), int(cluster_id), int((cluster_ids == cluster_id).sum()))
            for point_id, cluster_id in zip(ids, cluster_ids)
        ]

    points_df = create_local_dataframe(
        spark, points, f"id int, label string, {POSITION_SCHEMA}"
    )
    assert collect_rows(cluster_by_proximity(points_df, radius_km=0.1)) == expected

"""Test spatial searches against brute force in dense, sparse, polar and antimeridian regions."""

import random
from datetime import date
from itertools import combinations

import pytest

from skyledger import settings
from skyledger.operators.chains import cluster_by_distance
from skyledger.operators.nearest import find_nearest_neighbours
from skyledger.operators.tiles import DAYS_IN_YEAR, TASK_KEY, assign_tiles
from skyledger.spatial import networks, outliers
from skyledger.weather.locations import get_valid_locations
from tests import build
from tests.brute_force import group_by_label, haversine_km, linked_groups
from tests.compare import assert_rows, to_tuples


def locations(spark, coordinates_by_id):
    rows = [
        {
            "location_id": key,
            "latitude": latitude,
            "longitude": longitude,
            "elevation": 0,
        }
        for key, (latitude, longitude) in coordinates_by_id.items()
    ]
    return build.create_dataframe(spark, "locations", rows)


@pytest.fixture(scope="module")
def places():
    rng = random.Random(0)

    def sample_points(count, latitude, longitude, lat_spread, lon_spread):
        return [
            (
                latitude + rng.uniform(-lat_spread, lat_spread),
                (longitude + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    points = (
        [(5.0, 5.0)] * 60
        + sample_points(40, 0, 0, 85, 180)
        + sample_points(20, 7, 7, 1e-5, 1e-5)
    )
    points += sample_points(60, 30, 180, 0.8, 0.8) + sample_points(
        60, -89.5, 0, 0.5, 180
    )
    # Dense clusters along a diagonal, with edges just under or just over 20 km apart.
    for offset in (0, 0.1445, 0.2925, 0.437):
        points += sample_points(110, 10 + offset, 10 + offset, 0.01, 0.01)
    return {str(i): point for i, point in enumerate(points)}


def pairs_within(points, radius_km):
    return [
        (a, b)
        for a, b in combinations(points, 2)
        if haversine_km(points[a], points[b]) <= radius_km
    ]


def test_nearest_neighbours(spark, places, as_if_huge):
    expected = []
    for key, origin in places.items():
        candidates = [
            (round(1000 * haversine_km(origin, places[other])), other)
            for other in places
            if other != key
        ]
        expected += [
            (key, rank, other, metres)
            for rank, (metres, other) in enumerate(sorted(candidates)[:3], 1)
        ]
    with settings.overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows(
            find_nearest_neighbours(
                get_valid_locations(locations(spark, places)), "location_id", 3
            ),
            expected,
        )


def test_nearest_neighbours_with_antipodal_points_and_fewer_than_k_candidates(spark):
    antipodal_df = get_valid_locations(
        locations(spark, {"a": (0.0, 0.0), "b": (0.0, 180.0)})
    )
    expected = [("a", 1, "b", 20_015_087), ("b", 1, "a", 20_015_087)]
    assert_rows(find_nearest_neighbours(antipodal_df, "location_id", 3), expected)


def test_location_clusters(spark, places, as_if_huge):
    clusters = linked_groups(places, pairs_within(places, 20))
    expected = [
        (key, min(cluster), len(cluster)) for cluster in clusters for key in cluster
    ]
    assert_rows(networks.location_clusters(locations(spark, places)), expected)


@pytest.mark.parametrize("km", [0.15, 3000])
def test_cluster_by_distance_with_small_and_large_radii(spark, places, km):
    clustered_df = cluster_by_distance(
        get_valid_locations(locations(spark, places)), km, "location_id"
    )
    clusters = group_by_label(to_tuples(clustered_df.select("location_id", "chain")))
    assert clusters == linked_groups(places, pairs_within(places, km))


def test_rain_systems_link_neighbours_on_consecutive_days_and_split_on_dry_days(spark):
    locations_df = locations(spark, {"a": (0.0, 0.0), "b": (0.0, 0.4), "c": (0.0, 0.8)})
    rain_hours = {
        "a": [12.0, 0, 0, 0],
        "b": [0, 13.0, 11.9, 20.0],
        "c": [14.0, 0, 0, 0],
    }
    start = date(2016, 1, 1)
    rows = [
        row
        for key in rain_hours
        for row in build.daily(key, start, precipitation_hours=rain_hours[key])
    ]
    assert_rows(
        networks.find_rain_systems(build.days(spark, rows), locations_df),
        [
            (date(2016, 1, 1), "a", date(2016, 1, 2), 3, 3, 39.0),
            (date(2016, 1, 4), "b", date(2016, 1, 4), 1, 1, 20.0),
        ],
    )


def test_dense_tiles_are_split_without_missing_or_duplicate_pairs(spark, places):
    with settings.overridden(spark, {settings.ROWS_PER_TASK: str(50 * DAYS_IN_YEAR)}):
        tiled_pdf = assign_tiles(
            get_valid_locations(locations(spark, places)), 20
        ).toPandas()
    candidate_pairs = []
    for _, task_pdf in tiled_pdf.groupby(TASK_KEY):
        assert len(task_pdf) < 150
        neighbour_ids = list(task_pdf.location_id[task_pdf.is_neighbour])
        candidate_pairs += [
            (home, other)
            for home in task_pdf.location_id[task_pdf.is_home]
            for other in neighbour_ids
        ]
    expected_pairs = pairs_within(places, 20)
    assert len(candidate_pairs) == len(set(candidate_pairs))
    assert set(candidate_pairs) >= {
        *expected_pairs,
        *[pair[::-1] for pair in expected_pairs],
    }


def test_difference_equal_to_tolerance_is_not_an_outlier(spark):
    readings = {
        "a": [23.1, 23.100001],
        "b": [20.1, 20.1],
        "c": [20.0, 20.0],
        "d": [20.2, 20.2],
    }
    start = date(2016, 12, 31)
    rows = [
        row
        for key in readings
        for row in build.daily(key, start, temperature_2m_mean=readings[key])
    ]
    locations_df = locations(spark, dict.fromkeys(readings, (1.0, 1.0)))
    result = outliers.find_neighbour_outliers(build.days(spark, rows), locations_df)
    assert_rows(result, [("a", date(2017, 1, 1), 23.100001, 3, 20.1)])

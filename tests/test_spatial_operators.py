"""Check neighbourhood searches against brute-force pairwise haversine distances."""

from collections import defaultdict

import numpy as np
from pyspark.sql.functions import col, collect_list, sort_array

from dustline.functions.geo import EARTH_RADIUS_M, position
from dustline.operators.components import connected_components
from dustline.operators.spatial import Neighbourhoods, nearest_neighbours
from dustline.plans.fleet.neighbours import find_cell_outliers
from dustline.plans.history import get_latest_levels
from tests.support import make_df, report, rows, table


def generate_coordinates() -> np.ndarray:
    """Generate a dense cluster, duplicate points, a chain, points near the antimeridian and pole, and a sparse area."""
    rng = np.random.default_rng(5)
    groups = (
        rng.normal((48.0, 9.0), 0.012, (300, 2)),
        np.tile((48.0, 9.0), (150, 1)),
        np.array([(10.0 + 0.0179 * step, -3.0) for step in range(40)]),
        rng.normal((-16.0, 180.0), 0.02, (30, 2)),
        rng.uniform((89.97, -180), (90, 180), (20, 2)),
        rng.uniform((50.0, 5.0), (50.3, 5.4), (80, 2)),
    )
    coords = np.concatenate(groups)
    coords[:, 1] = (coords[:, 1] + 180) % 360 - 180
    return rng.permutation(coords)


def haversine_metres(coords: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(coords).T
    hav_dlat, hav_dlon = (
        np.sin((angle[:, None] - angle) / 2) ** 2 for angle in (lat, lon)
    )
    return np.round(
        2
        * EARTH_RADIUS_M
        * np.arcsin(np.sqrt(hav_dlat + np.outer(np.cos(lat), np.cos(lat)) * hav_dlon))
    )


def create_positions_df(spark, coords: np.ndarray):
    coords_df = make_df(
        spark,
        id=list(range(len(coords))),
        north=coords[:, 0].tolist(),
        east=coords[:, 1].tolist(),
    )
    return coords_df.select("id", position(col("north"), col("east")).alias("position"))


COORDINATES = generate_coordinates()
DISTANCE_MATRIX_M = haversine_metres(COORDINATES)


def test_nearest_neighbours(spark):
    expected = []
    for point_id, distances in enumerate(DISTANCE_MATRIX_M):
        neighbours = sorted(
            (metres, other_id)
            for other_id, metres in enumerate(distances)
            if other_id != point_id and metres <= 5000
        )
        expected += [
            (point_id, other_id, rank, metres)
            for rank, (metres, other_id) in enumerate(neighbours[:5], 1)
        ]
    assert rows(
        nearest_neighbours(create_positions_df(spark, COORDINATES), "id", 5, 5000)
    ) == sorted(expected)


def test_cover_contains_each_neighbour_exactly_once(spark):
    points_df = create_positions_df(spark, COORDINATES)
    neighbourhoods = Neighbourhoods(points_df, 2000, leaf_positions=4)
    members_df = neighbourhoods.with_cubes(points_df).select(
        "cube", col("id").alias("other")
    )
    pairs_df = points_df.join(neighbourhoods.cover(), "position").join(
        members_df, "cube"
    )
    assert rows(pairs_df, "id", "other") == [
        tuple(pair) for pair in np.argwhere(DISTANCE_MATRIX_M <= 2000).tolist()
    ]


def test_cover_of_dense_cluster_is_much_smaller_than_pair_count(spark):
    coords = np.random.default_rng(6).normal((48.0, 9.0), 0.004, (3000, 2))
    assert (
        Neighbourhoods(create_positions_df(spark, coords), 2000).cover().count()
        < (haversine_metres(coords) <= 2000).sum() / 50
    )


def test_clusters_include_transitively_connected_points(spark):
    labels = np.arange(len(COORDINATES))
    while (
        labels
        != (
            min_labels := np.where(DISTANCE_MATRIX_M <= 2000, labels, len(labels)).min(
                axis=1
            )
        )
    ).any():
        labels = min_labels
    expected = defaultdict(list)
    for point_id, label in enumerate(labels):
        expected[label].append(point_id)

    points_df = create_positions_df(spark, COORDINATES)
    clusters = (
        Neighbourhoods(points_df, 2000, leaf_positions=4)
        .with_cluster(points_df)
        .groupBy("cluster")
    )
    actual = rows(
        clusters.agg(sort_array(collect_list("id")).alias("members")), "members"
    )
    assert [members for (members,) in actual] == sorted(expected.values())


def test_connected_components_of_long_path_star_and_self_loop(spark):
    path = np.random.default_rng(7).permutation(200).tolist()
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
        (999, 300),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 300) for node in (*range(301, 400), 999)
    ]
    assert (
        rows(connected_components(spark.createDataFrame(edges, "a int, b int")))
        == expected
    )


def test_extreme_outlier_does_not_distort_neighbour_statistics(spark):
    levels = {"a": 10, "b": 20, "c": 30, "d": 1e30}
    history_df = table(
        spark,
        "report_history",
        [report(1, sensor, 0, level) for sensor, level in levels.items()],
    )
    sites_df = make_df(
        spark, sensor_id=list(levels), latitude=["48.1"] * 4, longitude=["9.2"] * 4
    )
    outliers_df = find_cell_outliers(get_latest_levels(history_df), sites_df)
    assert rows(outliers_df, "sensor_id", "neighbour_mean", "z_score") == [
        ("d", 20.0, 1e30 / 10)
    ]

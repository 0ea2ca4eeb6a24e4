"""Tests for nearest-neighbour search against a brute-force distance matrix."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_array_equal

from aerosol_qc.models import neighbours
from aerosol_qc.models.search import OwnedPoints, nearest_in_batch
from tests import brute_force
from tests.made_up import hour


@settings(max_examples=150, deadline=None, database=None)
@given(
    seed=st.integers(0, 2**32),
    size=st.integers(1, 400),
    dimensions=st.sampled_from([1, 2, 8]),
    distinct_values=st.sampled_from([1, 3, 1000]),
    owners=st.sampled_from([1, 2, 5, 1000]),
    k=st.sampled_from([1, 5, 35]),
    apart=st.booleans(),
)
def test_knn_is_exact_and_breaks_ties_by_lowest_index(
    seed, size, dimensions, distinct_values, owners, k, apart
):
    rng = np.random.default_rng(seed)
    owner_ids = rng.integers(owners, size=size + 50)
    points = (
        rng.integers(distinct_values, size=(size + 50, dimensions)) / 7
        + apart * 1000 * owner_ids[:, None]
    )
    sq_distances = brute_force.squared_distances(points[:50], points[50:])
    distances, expected = brute_force.nearest(
        np.where(owner_ids[:50, None] == owner_ids[50:], np.inf, sq_distances), k
    )

    _, indices = nearest_in_batch(
        OwnedPoints(points[:50], owner_ids[:50]),
        OwnedPoints(points[50:], owner_ids[50:]),
        k,
    )
    assert_array_equal(indices[:, :size], np.where(np.isinf(distances), -1, expected))
    assert (indices[:, size:] == -1).all()


def test_knn_avoids_all_pairs_comparison_of_duplicate_points():
    points = OwnedPoints(np.ones((100_000, 2)), np.arange(100_000))
    distances, indices = nearest_in_batch(points, points, 3)
    assert (
        not distances.any()
        and indices[1].tolist() == [0, 2, 3]
        and indices[-1].tolist() == [0, 1, 2]
    )


def test_knn_join_matches_distant_stations_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 50)
    stations = np.repeat([1, 2, 3], [200, 120, 2])
    points = (
        np.random.default_rng(0).random((len(stations), 2)) + 100 * stations[:, None]
    )
    rows = [
        (0, int(station), hour(i), points[i].tolist(), i)
        for i, station in enumerate(stations)
    ]
    schema = "group bigint, stationcode bigint, obs_time timestamp_ntz, point array<double>, i int"
    points_df = spark.createDataFrame(rows, schema)
    result_df = neighbours.NeighbourSearch(
        3, exclude=["stationcode"], carry=["i"]
    ).join(points_df, points_df)

    sq_distances = np.where(
        stations[:, None] == stations,
        np.inf,
        brute_force.squared_distances(points, points),
    )
    _, expected = brute_force.nearest(sq_distances, 3)
    assert_array_equal(
        [row[0] for row in result_df.sort("i").select("neighbours.i").collect()],
        expected,
    )

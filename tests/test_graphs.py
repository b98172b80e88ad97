"""Compare graph traversals and distance searches with brute-force implementations."""

import math
import random
from collections import Counter

import pytest

from firmatlas.functions.geo import EARTH_RADIUS_KM
from firmatlas.operators.distances import aggregate_within_radius
from firmatlas.operators.graphs import hops_to_nearest_provider, hub_centres
from tests.support import collect_multiset, make_df, capture_job_ids


def test_nearest_provider_breaks_ties_by_smallest_town_key(spark):
    edges = [(5, 4), (4, 3), (3, 2), (2, 1), (3, 6), (7, 8)]
    neighbours_df = make_df(
        spark, "town_key int, neighbour_key int", edges + [pair[::-1] for pair in edges]
    )
    towns_df = make_df(spark, "town_key int", [(key,) for key in range(1, 10)])
    sites_df = make_df(
        spark,
        "activity_key int, town_key int, is_active boolean",
        [
            (10, 5, True),
            (10, 5, True),
            (10, 1, True),
            (10, 7, False),
            (20, 9, True),
            (30, -1, True),
            (-1, 2, True),
        ],
    )
    reachable = {
        (10, 1): (0, 1),
        (10, 2): (1, 1),
        (10, 3): (2, 1),
        (10, 4): (1, 5),
        (10, 5): (0, 5),
        (10, 6): (3, 1),
    }
    reachable[20, 9] = (0, 9)
    expected = [
        (a, town, *reachable.get((a, town), (None, None)))
        for a in (10, 20)
        for town in range(1, 10)
    ]
    assert collect_multiset(
        hops_to_nearest_provider(sites_df, towns_df, neighbours_df)
    ) == Counter(expected)


def test_deep_search_matches_per_town_bfs_with_bounded_job_count(spark):
    rng = random.Random(3)
    towns = rng.sample(range(1000), 150)
    edges = [
        *zip(towns[:100], towns[1:101]),
        *(rng.sample(towns[100:], 2) for _ in range(45)),
    ]
    edges = {(a, b) for pair in edges for a, b in (pair, pair[::-1])}
    providers = {
        activity: set(rng.sample(towns, 1 + activity % 5)) for activity in range(40)
    }

    def bfs(activity: int, town: int) -> tuple:
        visited, frontier, hops = {town}, {town}, 0
        while frontier and not frontier & providers[activity]:
            frontier, hops = {b for a, b in edges if a in frontier} - visited, hops + 1
            visited |= frontier
        return (
            activity,
            town,
            *(
                (hops, min(frontier & providers[activity]))
                if frontier
                else (None, None)
            ),
        )

    sites = [
        (activity, town, True)
        for activity, provider_towns in providers.items()
        for town in provider_towns
    ]
    result_df = hops_to_nearest_provider(
        make_df(spark, "activity_key int, town_key int, is_active boolean", sites),
        make_df(spark, "town_key int", zip(towns)),
        make_df(spark, "town_key int, neighbour_key int", edges),
    )
    actual = Counter()
    assert (
        len(capture_job_ids(spark, lambda: actual.update(collect_multiset(result_df))))
        <= 4
    )
    assert actual == Counter(
        bfs(activity, town) for activity in providers for town in towns
    )
    assert max(row[2] or 0 for row in actual) > 90


def test_hub_chains_resolve_to_smallest_town_key_in_cycle(spark):
    rng = random.Random(5)
    hubs = {town: rng.randrange(130) for town in range(120) if rng.random() < 0.95}
    chain = rng.sample(range(200, 260), 60)
    hubs |= dict(zip(chain, chain[1:])) | {chain[-1]: chain[40], 300: 300}
    towns = [*range(120), *chain, 300]

    def find_centre(town):
        path = [town]
        while (next_hub := hubs.get(path[-1])) in towns and next_hub not in path:
            path.append(next_hub)
        centre = min(path[path.index(next_hub) :]) if next_hub in path else path[-1]
        return town, centre, path.index(centre)

    result_df = hub_centres(
        make_df(spark, "town_key int", zip(towns)),
        make_df(spark, "town_key int, hub_key int", hubs.items()),
    )
    assert collect_multiset(result_df) == Counter(map(find_centre, towns))


@pytest.mark.parametrize(
    "radius_km, target_count", [(100, 150), (0, 150), (3000, 20), (100, 1)]
)
def test_spatial_grid_search_matches_brute_force(spark, radius_km, target_count):
    rng = random.Random(target_count)
    points = [
        (179.9, 10.0),
        (-179.9, 10.0),
        (0.0, 90.0),
        (120.0, 89.8),
        (0.0, 0.0),
        (180.0, 0.0),
    ]
    points += [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(100)]
    points += [(rng.uniform(-48, -44), rng.uniform(-20, -16)) for _ in range(200)]
    targets = [
        (point, rng.randint(1, 5))
        for point in [*points[:4:2], *rng.sample(points, target_count)][:target_count]
    ]

    def haversine_km(a, b):
        (x1, y1), (x2, y2) = (map(math.radians, point) for point in (a, b))
        haversine = (
            math.sin((y2 - y1) / 2) ** 2
            + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
        )
        return round(2 * EARTH_RADIUS_KM * math.asin(min(1, math.sqrt(haversine))), 2)

    def compute_expected_row(key, point):
        distance_weights = [
            (haversine_km(point, target), weight) for target, weight in targets
        ]
        return (
            key,
            sum(weight for km, weight in distance_weights if km <= radius_km),
            min(distance_weights)[0],
        )

    point_ddl = "point struct<longitude: double, latitude: double>"
    origins_df = make_df(spark, f"town_key int, {point_ddl}", enumerate(points))
    result_df = aggregate_within_radius(
        origins_df, make_df(spark, f"{point_ddl}, weight bigint", targets), radius_km
    )
    assert collect_multiset(result_df) == Counter(
        compute_expected_row(*origin) for origin in enumerate(points)
    )

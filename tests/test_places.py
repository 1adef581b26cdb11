"""Compare nearest-neighbour search and proximity regions with brute-force pairwise results."""

import math
import random

import pytest

from skyledger.operators.components import connected_components, proximity_regions
from skyledger.operators.nearest import find_nearest_within_radius
from tests.building import to_multiset, make_df

PLACE_SCHEMA = {
    "day": "int",
    "place": "string",
    "latitude": "double",
    "longitude": "double",
}


def haversine_km(place_a, place_b):
    lat_a = math.radians(place_a["latitude"])
    lat_b = math.radians(place_b["latitude"])
    delta_lon = math.radians(place_b["longitude"] - place_a["longitude"])
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin(delta_lon / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def generate_places(seed, count):
    """Generate places in a dense cluster, across the antimeridian and near a pole, some with identical coordinates."""
    rng = random.Random(seed)
    areas = [
        (48, 0.02, 11, 0.02),
        (48, 2, 11, 3),
        (-15, 3, 180, 3),
        (89, 1, 0, 180),
        (48, 0, 11, 0),
    ]
    places = []
    for index in range(count):
        lat, lat_spread, lon, lon_spread = rng.choice(areas)
        latitude = lat + rng.uniform(-lat_spread, lat_spread)
        longitude = lon + rng.uniform(-lon_spread, lon_spread)
        coordinates = {"latitude": latitude, "longitude": (longitude + 180) % 360 - 180}
        places.append({"day": index % 2, "place": f"p{index:03}", **coordinates})
    return places


@pytest.mark.parametrize("leaf_sites", [8, 1000])
def test_finds_nearest_site_regardless_of_density(spark, leaf_sites):
    query_points = generate_places(1, 120)
    sites = generate_places(2, 200)
    expected = {}
    for point in query_points:
        distance, nearest = min(
            (haversine_km(point, site), site["place"])
            for site in sites
            if site["day"] == point["day"]
        )
        if distance <= 100:
            expected[point["place"]] = (nearest, pytest.approx(distance, abs=1e-9))
    sites_df = make_df(spark, PLACE_SCHEMA, sites).withColumnRenamed("place", "site")
    matches = find_nearest_within_radius(
        make_df(spark, PLACE_SCHEMA, query_points), sites_df, ["day"], 100, leaf_sites
    ).collect()
    assert len(matches) == len(expected) < len(query_points)
    assert {row.place: (row.site, row.distance_km) for row in matches} == expected


def test_regions_are_connected_components_of_places_within_radius(spark):
    places, regions = generate_places(3, 300), []
    for place in places:
        adjacent_regions = [
            region
            for region in regions
            if any(
                other["day"] == place["day"] and haversine_km(place, other) <= 75
                for other in region
            )
        ]
        regions = [region for region in regions if region not in adjacent_regions] + [
            sum(adjacent_regions, [place])
        ]
    expected = {
        (
            place["day"],
            place["place"],
            min(other["place"] for other in region),
            len(region),
        ): 1
        for region in regions
        for place in region
    }
    assert (
        to_multiset(
            proximity_regions(make_df(spark, PLACE_SCHEMA, places), ["day"], 75)
        )
        == expected
    )


def test_long_path_graph_is_a_single_component(spark):
    nodes = random.Random(4).sample(range(300), 300)
    edges = [
        {"day": 0, "node": src, "other": dst} for src, dst in zip(nodes, nodes[1:])
    ]
    roots_df = connected_components(
        make_df(spark, dict.fromkeys(edges[0], "int"), edges), ["day"]
    ).rows
    assert to_multiset(roots_df, "node", "root") == {
        (node, 0): 1 for node in range(1, 300)
    }

"""Connected components of graphs, and distance-based clustering of places."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from skyledger.functions import geo
from skyledger.functions.aggregates import checksum
from skyledger.operators.joins import SizedDataFrame, join_dimension
from skyledger.operators.nearest import find_nearest_within_radius
from skyledger.scratch import materialize, materialize_measured


def connected_components(
    edges_df: DataFrame, keys: Sequence[str], prior_roots: SizedDataFrame | None = None
) -> SizedDataFrame:
    """Map each ``node`` to the smallest node in its component (``root``). Roots themselves are omitted.

    ``edges_df`` has ``node``, ``other`` and the ``keys`` columns, which identify independent graphs. Pass a
    previous result as ``prior_roots`` to add the edges to it incrementally.

    Each iteration hooks every root that has a smaller neighbour onto the smallest one, compresses paths, and
    relabels edge endpoints with their roots. Two iterations at least halve the number of roots in a component.
    """
    node_key, roots = [*keys, "node"], prior_roots
    if prior_roots is not None:
        # A dimension join that cannot broadcast scans the edges several times.
        edges_df = materialize(edges_df, "links")
    while True:
        if roots is not None:
            for endpoint in ("node", "other"):
                joined_df = roots.joined_to(
                    edges_df, [*keys, endpoint], "left", node=endpoint
                )
                edges_df = joined_df.withColumn(
                    endpoint, coalesce("root", endpoint)
                ).drop("root")
        endpoints = greatest("node", "other").alias("node"), least(
            "node", "other"
        ).alias("other")
        edges_df, stats = materialize_measured(
            edges_df.where(col("node") != col("other")).select(*keys, *endpoints),
            "links",
        )
        parents_df = edges_df.groupBy(*node_key).agg(F.min("other").alias("root"))
        if not stats["count"]:
            return roots or SizedDataFrame.written(parents_df, "roots")
        roots = _compress_paths(
            parents_df if roots is None else parents_df.unionByName(roots.rows), keys
        )


def _compress_paths(parents_df: DataFrame, keys: Sequence[str]) -> SizedDataFrame:
    """Point every node of a forest at its root using pointer jumping. Each pass halves the depth."""
    forest = SizedDataFrame.written(
        parents_df, "roots", checksum=checksum(*parents_df.columns)
    )
    while True:
        grandparents_df = forest.joined_to(
            forest.rows, [*keys, "root"], "left", root="above", node="root"
        )
        compressed_df = grandparents_df.select(
            *keys, "node", coalesce("above", "root").alias("root")
        )
        next_forest = SizedDataFrame.written(
            compressed_df, "roots", checksum=checksum(*parents_df.columns)
        )
        if next_forest.measures == forest.measures:
            return next_forest
        forest = next_forest


def proximity_regions(
    places_df: DataFrame, keys: Sequence[str], radius_km: float
) -> DataFrame:
    """Cluster places connected by paths with edges of at most ``radius_km``, within each ``keys`` group.

    ``places_df`` has ``keys``, ``place``, ``latitude`` and ``longitude``. The result has ``keys``, ``place``,
    ``region`` (the minimum ``place`` in the cluster) and ``region_size``.

    Place pairs are never enumerated. The grid is fine enough that all places in a cell are connected, so
    cells serve as the graph's nodes, and their number is bounded by the Earth's surface area.
    """
    cell_key = [*keys, "cell"]
    cell_size = (geo.chord_length(radius_km) - geo.EPSILON) / math.sqrt(3)
    places_df = materialize(
        geo.with_cartesian_point(places_df).withColumn(
            "cell", geo.grid_cell(col("point"), cell_size)
        ),
        "places",
    )
    cells_df = places_df.groupBy(*cell_key).agg(
        count("*").alias("size"),
        F.min(struct("place", "latitude", "longitude")).alias("first"),
        *geo.bounding_box(col("point")),
    )
    cells_df = materialize(cells_df.withColumn("node", col("first.place")), "cells")
    roots = connected_components(
        _build_cell_edges(places_df, cells_df, keys, radius_km), keys
    )
    region = coalesce("root", "node").alias("region")
    labelled_df = cells_df.join(roots.rows, [*keys, "node"], "left").select(
        *cell_key, "size", region
    )
    region_sizes = SizedDataFrame.written(
        labelled_df.groupBy(*keys, "region").agg(F.sum("size").alias("region_size")),
        "regions",
    )
    cell_regions = SizedDataFrame.written(
        region_sizes.joined_to(labelled_df, [*keys, "region"]), "regions"
    )
    return cell_regions.joined_to(places_df, cell_key).select(
        *keys, "place", "region", "region_size"
    )


def _build_cell_edges(
    places_df: DataFrame, cells_df: DataFrame, keys: Sequence[str], radius_km: float
) -> DataFrame:
    """Return the cell pairs (``node``, ``other``) with at least one pair of places within ``radius_km``."""
    # An edge spans at most sqrt(3) cell widths, so it ends within a 5 x 5 x 5 neighbourhood. Its cells are indexed
    # 0 to 124, with the current cell at 62. Checking only the higher indices visits each pair once.
    index = col("step")
    offsets = (floor(index / 25) - 2, floor(index / 5) % 5 - 2, index % 5 - 2)
    neighbour_cell = struct(
        *[
            (col("cell")[axis] + offset).alias(axis)
            for axis, offset in zip(geo.AXES, offsets)
        ]
    )
    targets_df = cells_df.select(
        *keys,
        col("cell").alias("target"),
        struct("size", "first", "low", "high").alias("there"),
    )
    src, dst = col("first"), col("there")
    representative_distance = geo.distance_km(
        src.latitude, src.longitude, dst.first.latitude, dst.first.longitude
    )
    pairs_df = (
        cells_df.withColumn("step", explode(sequence(lit(63), lit(124))))
        .withColumn("target", neighbour_cell)
        .join(targets_df, [*keys, "target"])
        .where(
            geo.min_box_distance(col("low"), col("high"), dst.low, dst.high)
            <= geo.chord_length(radius_km) + geo.EPSILON
        )
        .select(
            *keys,
            "cell",
            "target",
            "node",
            dst.first.place.alias("other"),
            (representative_distance <= radius_km).alias("linked"),
            (col("size") + dst.size > 2).alias("has_more"),
        )
    )
    needs_search = ~col("linked") & col("has_more")
    pairs_df, stats = materialize_measured(
        pairs_df, "pairs", undecided=count_if(needs_search)
    )
    edges_df = pairs_df.where("linked").select(*keys, "node", "other")
    if not stats["undecided"]:
        return edges_df
    queries_df = join_dimension(
        places_df, pairs_df.where(needs_search), [*keys, "cell"]
    ).select(*keys, "target", "node", "other", "place", "latitude", "longitude")
    sites_df = places_df.select(
        *keys,
        col("cell").alias("target"),
        col("place").alias("site"),
        "latitude",
        "longitude",
    )
    matched_df = find_nearest_within_radius(
        queries_df, sites_df, [*keys, "target"], radius_km
    ).select(*keys, "node", "other")
    return materialize(edges_df.unionByName(matched_df).distinct(), "links")

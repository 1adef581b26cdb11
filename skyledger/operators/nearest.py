"""Exact nearest-neighbour search within a radius, at a cost that does not grow with local density."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    getbit,
    least,
    lit,
    sequence,
    struct,
    transform,
)

from skyledger.functions import geo
from skyledger.operators.joins import join_dimension
from skyledger.scratch import materialize, materialize_measured

MAX_LEAF_SITES = 32
SUBDIVISION_FACTOR = 4


def covering_cells(point: Column, radius_km: float) -> Column:
    """Return the eight cells of size ``initial_cell_size(radius_km)`` that cover the radius around ``point``."""
    cell_size = initial_cell_size(radius_km)
    min_corner = {axis: floor(point[axis] / cell_size - 0.5) for axis in geo.AXES}

    def build_cell(index: Column) -> Column:
        offsets = {axis: getbit(index, lit(bit)) for bit, axis in enumerate(geo.AXES)}
        return struct(
            *[(min_corner[axis] + offsets[axis]).alias(axis) for axis in geo.AXES]
        )

    return transform(sequence(lit(0), lit(7)), build_cell)


def initial_cell_size(radius_km: float) -> float:
    """Return the side length of the top-level grid cells for a search radius."""
    return 2 * (geo.chord_length(radius_km) + geo.EPSILON)


def find_nearest_within_radius(
    queries_df: DataFrame,
    sites_df: DataFrame,
    keys: Sequence[str],
    radius_km: float,
    leaf_size: int = MAX_LEAF_SITES,
) -> DataFrame:
    """Find each query point's nearest site with matching join ``keys``, if one lies within the radius.

    Both inputs have ``keys``, ``latitude`` and ``longitude``. A query point is identified by all its
    non-coordinate columns, and a site by ``site``, whose smallest value breaks ties. The result has the
    query's identifying columns, ``site`` and ``distance_km``.

    A query is compared only with sites in cells that hold at most ``leaf_size``. Denser cells are
    subdivided, and subcells that cannot improve on the query's best candidate are pruned. With no
    dense cells, this is a single grid join.
    """
    id_cols = [
        name for name in queries_df.columns if name not in ("latitude", "longitude")
    ]
    cell_key = [*keys, "cell"]
    point = col("point")
    cell_size = initial_cell_size(radius_km)

    deduplicated_df = sites_df.groupBy(*keys, "latitude", "longitude").agg(
        F.min("site").alias("site")
    )
    sites_df = geo.with_cartesian_point(deduplicated_df).select(
        *keys,
        "point",
        struct("site", "latitude", "longitude").alias("found"),
        geo.grid_cell(point, cell_size).alias("cell"),
    )
    probes_df = geo.with_cartesian_point(queries_df).withColumn(
        "cell", explode(covering_cells(point, radius_km))
    )

    candidate_dfs = []
    while True:
        should_split = (col("count") > leaf_size) & lit(cell_size > geo.EPSILON)
        dense_df, stats = materialize_measured(
            sites_df.groupBy(*cell_key).count().where(should_split).drop("count"),
            "cells",
        )
        if not stats["count"]:
            candidate_dfs.append(
                join_dimension(probes_df, sites_df.drop("point"), cell_key)
            )
            break
        candidate_dfs.append(
            join_dimension(
                probes_df,
                sites_df.drop("point").join(dense_df, cell_key, "left_anti"),
                cell_key,
            )
        )
        cell_size /= SUBDIVISION_FACTOR
        sites_df = sites_df.join(dense_df, cell_key, "left_semi")
        sites_df = materialize(
            sites_df.withColumn("part", geo.grid_cell(point, cell_size)), "sites"
        )
        probes_df = materialize(
            _refine_to_candidate_subcells(
                probes_df, sites_df, cell_key, id_cols, radius_km
            ),
            "probes",
        )
        sites_df = sites_df.drop("cell").withColumnRenamed("part", "cell")

    candidate = col("found")
    distance = geo.distance_km(
        col("latitude"), col("longitude"), candidate.latitude, candidate.longitude
    )
    # Round to the micrometre so that near-identical distances count as ties.
    sort_key = struct(
        F.round("distance_km", 9).alias("rank"),
        candidate.site.alias("site"),
        "distance_km",
    )
    return (
        reduce(DataFrame.unionByName, candidate_dfs)
        .withColumn("distance_km", distance)
        .where(col("distance_km") <= radius_km)
        .groupBy(*id_cols)
        .agg(F.min(sort_key).alias("best"))
        .select(*id_cols, "best.site", "best.distance_km")
    )


def _refine_to_candidate_subcells(
    probes_df: DataFrame,
    sites_df: DataFrame,
    cell_key: list[str],
    id_cols: list[str],
    radius_km: float,
) -> DataFrame:
    """Reassign probes from dense cells to the subcells that may contain the query's nearest site."""
    point, sample = col("point"), col("sample")
    subcells_df = sites_df.groupBy(*cell_key, "part").agg(
        *geo.bounding_box(point), F.min(point).alias("sample")
    )
    best_distance = F.min(geo.min_box_distance(point, point, sample, sample)).over(
        Window.partitionBy(*id_cols)
    )
    return (
        join_dimension(probes_df, subcells_df, cell_key)
        .withColumn(
            "bound",
            least(best_distance, lit(geo.chord_length(radius_km))) + geo.EPSILON,
        )
        .where(
            geo.min_box_distance(point, point, col("low"), col("high")) <= col("bound")
        )
        .withColumn("cell", col("part"))
        .select(*probes_df.columns)
    )

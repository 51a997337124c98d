"""Exact nearest-neighbour join on a sphere.

A single grid would pair every point in a city with every site in it. Instead, sites are indexed in a hierarchical
grid, and each point searches only the cells that could contain a site closer than its best match so far. The
search stops at leaf cells with few sites, and exact distances are computed only for those sites.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from starloom.functions.geo import cartesian_km, distance_km, is_valid
from starloom.operators.joins import lookup
from starloom.operators.relational import union_all
from starloom.runtime.scratch import materialize

# A cell with at most this many sites is not subdivided.
LEAF_SITES = 64
# Cell width shrinks by this factor at each grid level.
REFINEMENT = 4

_AXES = ("x", "y", "z")
_POINT_COLUMNS = ("lat", "lng")
# Distances are compared in whole metres, so a site this much further away may still tie.
_TIE_TOLERANCE_KM = 0.0011
_FINEST_CELL_KM = 1e-6


def join_nearest_site(
    df: DataFrame, sites_df: DataFrame, max_distance_m: int
) -> DataFrame:
    """Add each row's nearest ``site`` and its ``distance_m``, or nulls if no site is within ``max_distance_m``.

    Both inputs need ``lat`` and ``lng`` columns, and ``sites_df`` needs an ID column ``site``. Distances are rounded
    to whole metres, and ties are broken by the lowest ID. Each distinct location is searched only once.
    """
    keyed_df = materialize(
        df.withColumn(
            "point", when(is_valid(_POINT_COLUMNS), concat_ws(" ", *_POINT_COLUMNS))
        )
    )
    points_df = _with_cartesian_coords(
        keyed_df.where(isnotnull("point")).select("point", *_POINT_COLUMNS).distinct()
    )
    places = materialize(
        _with_cartesian_coords(
            sites_df.where(is_valid(_POINT_COLUMNS))
            .groupBy(*_POINT_COLUMNS)
            .agg(F.min("site").alias("site"))
        )
    )

    candidates_df = _find_candidate_pairs(
        points_df, places, reach_km=max_distance_m / 1000 + _TIE_TOLERANCE_KM
    )
    distance_m = F.round(
        1000 * distance_km(_POINT_COLUMNS, ("site_lat", "site_lng"))
    ).cast("int")
    nearest_df = candidates_df.groupBy("point").agg(
        F.min(struct(distance_m.alias("distance_m"), "site")).alias("nearest")
    )
    matches_df = nearest_df.select("point", "nearest.site", "nearest.distance_m").where(
        col("distance_m") <= max_distance_m
    )
    return lookup(keyed_df, matches_df, "point", "left").select(
        *df.columns, "site", "distance_m"
    )


def join_sites_within_radius(
    df: DataFrame, sites_df: DataFrame, reach_km: float
) -> DataFrame:
    """Join each row to every ``site`` within ``reach_km``. See :func:`join_nearest_site` for the input columns.

    The output grows with site density, so this is best suited to sparse sites, such as towns.
    """
    width_km = 2 * reach_km
    places = _with_cartesian_coords(sites_df.where(is_valid(_POINT_COLUMNS))).select(
        _cell_id(width_km), "site", *_POINT_COLUMNS
    )
    probes_df = _explode_nearby_cells(
        _with_cartesian_coords(df.where(is_valid(_POINT_COLUMNS))), width_km, reach_km
    )
    pairs_df = lookup(
        probes_df, places.toDF("parent", "site", "site_lat", "site_lng"), "parent"
    )
    return pairs_df.where(
        distance_km(_POINT_COLUMNS, ("site_lat", "site_lng")) <= reach_km
    ).select(*df.columns, "site")


def _find_candidate_pairs(
    points_df: DataFrame, places: DataFrame, reach_km: float
) -> DataFrame:
    """Return candidate (point, site) pairs that include each point's nearest site within ``reach_km``."""
    width_km = REFINEMENT * reach_km
    frontier_df = _explode_nearby_cells(points_df, width_km, reach_km)
    candidate_dfs = []
    while True:
        cells_df = _summarize_cells(places, width_km / REFINEMENT)
        width_km /= REFINEMENT
        pruned_df = materialize(
            _prune_cells(lookup(frontier_df, cells_df, "parent"), reach_km)
        )
        is_leaf = (col("sites") <= LEAF_SITES) | lit(width_km < _FINEST_CELL_KM)
        cell_sites_df = places.select(_cell_id(width_km), "site", *_POINT_COLUMNS).toDF(
            "cell", "site", "site_lat", "site_lng"
        )
        candidate_dfs.append(lookup(pruned_df.where(is_leaf), cell_sites_df, "cell"))
        frontier_df = pruned_df.where(~is_leaf).select(
            *points_df.columns, col("cell").alias("parent")
        )
        if frontier_df.isEmpty():
            return union_all(candidate_dfs)


def _with_cartesian_coords(df: DataFrame) -> DataFrame:
    return df.withColumns(dict(zip(_AXES, cartesian_km(_POINT_COLUMNS))))


def _cell_id(width_km: float) -> Column:
    return xxhash64(*(floor(col(axis) / width_km) for axis in _AXES))


def _explode_nearby_cells(
    points_df: DataFrame, width_km: float, reach_km: float
) -> DataFrame:
    """Explode each point into one row per ``parent`` cell that its search radius overlaps (at most eight)."""
    exploded_df = points_df
    for axis in _AXES:
        index_bounds = (
            floor((col(axis) + offset) / width_km) for offset in (-reach_km, reach_km)
        )
        exploded_df = exploded_df.withColumn(
            f"{axis}_index", explode(sequence(*index_bounds))
        )
    return exploded_df.select(
        *points_df.columns,
        xxhash64(*(f"{axis}_index" for axis in _AXES)).alias("parent"),
    )


def _summarize_cells(places: DataFrame, width_km: float) -> DataFrame:
    """Return the site count, bounding box and a representative site for each non-empty cell at one grid level."""
    return places.groupBy(
        _cell_id(width_km * REFINEMENT).alias("parent"),
        _cell_id(width_km).alias("cell"),
    ).agg(
        count("*").alias("sites"),
        struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
        F.min(struct(*_AXES)).alias("example"),
    )


def _prune_cells(pairs_df: DataFrame, reach_km: float) -> DataFrame:
    """For each point, keep the cells whose bounding box is no further away than the nearest representative site."""

    def euclidean_distance(delta_template: str) -> Column:
        return expr(
            f"sqrt({' + '.join(f'pow({delta_template.format(a=axis)}, 2)' for axis in _AXES)})"
        )

    box_distance = euclidean_distance("greatest(low.{a} - {a}, {a} - high.{a}, 0)")
    site_distance = euclidean_distance("example.{a} - {a}")
    nearby_df = pairs_df.withColumns(
        {"to_box": box_distance, "to_example": site_distance}
    ).where(col("to_box") <= reach_km)
    bounded_df = nearby_df.withColumn(
        "bound",
        F.min("to_example").over(Window.partitionBy("point")) + _TIE_TOLERANCE_KM,
    )
    return bounded_df.where("to_box <= bound").select(
        "point", *_POINT_COLUMNS, *_AXES, "cell", "sites"
    )

"""Single-linkage clustering of 3D points with a distance threshold.

Comparing all nearby points is quadratic in dense regions and unnecessary for connectivity. Points
are bucketed into grid cells small enough that all points in a cell are within the threshold of each
other, so one close pair is enough to connect two cells. Bounding boxes and one representative point
per cell resolve most cell pairs. Sparse cells are compared pairwise, and dense cells are subdivided
until resolved.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.operators.components import connected_components
from parcelstar.operators.joins import lookup_join
from parcelstar.operators.shaping import union_all
from parcelstar.sources.tables import materialize

# Maximum pairwise point comparisons per cell pair. Pairs that need more are subdivided.
MAX_DIRECT_COMPARISONS = 1024

_AXES = ("x", "y", "z")

# Neighbours can be up to two cells away on each axis. Using half the offsets yields each pair once.
_NEIGHBOUR_OFFSETS = [
    offset for offset in itertools.product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]


def cluster_points(
    points_df: DataFrame,
    max_distance: float,
    max_comparisons: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Label points ``(id, x, y, z)`` with the minimum ``id`` in their ``cluster``."""
    cell_size = max_distance / math.sqrt(3) * (1 - 1e-9)
    points_df = materialize(points_df.select("id", *_AXES), "points")
    cells_df = materialize(_aggregate_cells(points_df, cell_size), "cells")
    components_df = connected_components(
        _build_cell_edges(points_df, cells_df, cell_size, max_distance, max_comparisons)
    )
    clusters_df = cells_df.join(
        components_df, F.col("box.least_id") == F.col("node"), "left"
    ).select("cell", F.coalesce("component", "box.least_id").alias("cluster"))
    return lookup_join(
        points_df.select("id", _grid_cell(cell_size)), clusters_df, "cell", "inner"
    ).drop("cell")


def _build_cell_edges(
    points_df: DataFrame,
    cells_df: DataFrame,
    cell_size: float,
    max_distance: float,
    max_comparisons: int,
) -> DataFrame:
    """Build edges ``(a, b)`` between the minimum IDs of cells with a point pair within ``max_distance``."""
    pairs_df = _pair_neighbouring_cells(cells_df)
    edge_dfs = []
    while True:
        classified_df = materialize(
            _classify_cell_pairs(pairs_df, max_distance, max_comparisons), "cell-pairs"
        )
        matched_df = _filter_by_point_distance(
            classified_df.where("verdict = 'compare'"),
            points_df,
            cell_size,
            max_distance,
        )
        edge_dfs.append(
            classified_df.where("verdict = 'close'")
            .select("a", "b")
            .unionByName(matched_df)
        )
        dense_pairs_df = classified_df.where("verdict = 'split'")
        if dense_pairs_df.isEmpty():
            return union_all(edge_dfs)
        cell_size /= 2
        pairs_df = _subdivide_cell_pairs(
            dense_pairs_df.join(edge_dfs[-1], ["a", "b"], "left_anti"),
            _aggregate_cells(points_df, cell_size),
        )


def _grid_cell(cell_size: float) -> Column:
    return F.struct(
        *(F.floor(F.col(axis) / cell_size).alias(axis) for axis in _AXES)
    ).alias("cell")


def _aggregate_cells(points_df: DataFrame, cell_size: float) -> DataFrame:
    """Summarize each non-empty ``cell`` as a ``box``: count, bounds, minimum ID and that point's position."""
    agg_exprs = [F.count("*").alias("size"), F.min("id").alias("least_id")]
    for axis in _AXES:
        agg_exprs += [
            F.min(axis).alias(f"low_{axis}"),
            F.max(axis).alias(f"high_{axis}"),
            F.min_by(axis, "id").alias(axis),
        ]
    return (
        points_df.select("*", _grid_cell(cell_size))
        .groupBy("cell")
        .agg(F.struct(*agg_exprs).alias("box"))
    )


def _pair_neighbouring_cells(cells_df: DataFrame) -> DataFrame:
    offsets_sql = ", ".join(f"array{offset}" for offset in _NEIGHBOUR_OFFSETS)
    neighbour_sql = ", ".join(
        f"cell.{axis} + step[{i}] AS {axis}" for i, axis in enumerate(_AXES)
    )
    return (
        cells_df.selectExpr("*", f"explode(array({offsets_sql})) AS step")
        .selectExpr(
            "cell AS cell_a", "box AS box_a", f"struct({neighbour_sql}) AS cell_b"
        )
        .join(cells_df.toDF("cell_b", "box_b"), "cell_b")
        .selectExpr("*", "box_a.least_id AS a", "box_b.least_id AS b")
    )


def _subdivide_cell_pairs(pairs_df: DataFrame, finer_cells_df: DataFrame) -> DataFrame:
    """Replace both cells of each pair with their non-empty child cells (up to eight each)."""
    parent_cell = F.struct(
        *(F.shiftright(f"cell.{axis}", 1).alias(axis) for axis in _AXES)
    )
    children_df = finer_cells_df.select(parent_cell, "cell", "box")
    pairs_df = pairs_df.selectExpr("a", "b", "cell_a AS parent_a", "cell_b AS parent_b")
    for suffix in "ab":
        suffixed_df = children_df.toDF(
            f"parent_{suffix}", f"cell_{suffix}", f"box_{suffix}"
        )
        pairs_df = pairs_df.join(suffixed_df, f"parent_{suffix}")
    return pairs_df


def _classify_cell_pairs(
    pairs_df: DataFrame, max_distance: float, max_comparisons: int
) -> DataFrame:
    """Prune pairs whose bounding boxes are over ``max_distance`` apart and assign the rest a ``verdict``."""
    gap_template = (
        "greatest(box_a.low_{0} - box_b.high_{0}, box_b.low_{0} - box_a.high_{0}, 0D)"
    )
    classification = (
        F.when(_is_within_distance("box_a.{0} - box_b.{0}", max_distance), "close")
        .when(
            F.expr(f"double(box_a.size) * box_b.size <= {max_comparisons}"), "compare"
        )
        .otherwise("split")
    )
    return pairs_df.where(_is_within_distance(gap_template, max_distance)).select(
        "a", "b", "cell_a", "cell_b", classification.alias("verdict")
    )


def _filter_by_point_distance(
    pairs_df: DataFrame, points_df: DataFrame, cell_size: float, max_distance: float
) -> DataFrame:
    cell_points_df = points_df.select(_grid_cell(cell_size), F.struct(*_AXES))
    for suffix in "ab":
        pairs_df = lookup_join(
            cell_points_df.toDF(f"cell_{suffix}", f"point_{suffix}"),
            pairs_df,
            f"cell_{suffix}",
            "inner",
        )
    return pairs_df.where(
        _is_within_distance("point_a.{0} - point_b.{0}", max_distance)
    ).select("a", "b")


def _is_within_distance(delta_template: str, max_distance: float) -> Column:
    """Check whether a Euclidean distance is at most ``max_distance``.

    ``delta_template`` is the SQL for the per-axis difference, with ``{0}`` as the axis placeholder.
    """
    return (
        F.expr(" + ".join(f"pow({delta_template.format(axis)}, 2)" for axis in _AXES))
        <= max_distance**2
    )

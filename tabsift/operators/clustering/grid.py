"""Bounded-size summary of a set of points: the count and mean per cell of an adaptive grid."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.functions.names import quoted
from tabsift.functions.values import double_literal_sql
from tabsift.operators.clustering.seeding import estimate_inertia
from tabsift.operators.copies import DUPLICATE_COUNT

MAX_GRID_CELLS = 65_536
# Stop splitting a cell once the upper bound on its inertia is below this fraction of the clustering's inertia.
MAX_WITHIN_CELL_FRACTION = 0.02
# Each split adds a branch to a CASE expression. Cells over this limit are deferred to the next pass.
SPLITS_PER_PASS = 32


class _CellStats(NamedTuple):
    """The weight, mean and bounding box of each non-empty cell."""

    weights: np.ndarray
    means: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


@np.errstate(over="ignore", invalid="ignore")
def summarize_on_grid(
    points: DataFrame, features: Sequence[str], scales: np.ndarray, clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell means and weights of a grid fine enough for the given number of ``clusters``.

    Every point belongs to one cell. A coarse cell is split within its own bounding box, which always separates
    some of its points regardless of outliers elsewhere. There are therefore fewer cells than clusters only if
    no cell holds two distinct points. One pass after computing the bounding box usually suffices, plus one
    for each order of magnitude of extreme outliers.
    """
    max_cells = max(MAX_GRID_CELLS, 2 * clusters)
    cells = _compute_cell_stats(points, features, "0")
    while 0 < len(cells.weights) < max_cells:
        remaining_capacity = max_cells - len(cells.weights)
        split_indices = _rank_cells_to_split(cells, scales, clusters)[
            : min(SPLITS_PER_PASS, remaining_capacity)
        ]
        if not len(split_indices):
            break
        split_depth = int(math.log2(1 + remaining_capacity // len(split_indices)))
        branches = [
            _cell_split_sql(
                features,
                scales,
                cells.lows[cell],
                cells.highs[cell],
                split_depth,
                first_part=i << split_depth,
            )
            for i, cell in enumerate(split_indices)
        ]
        subcells = _compute_cell_stats(
            points, features, f"CASE {' '.join(branches)} END"
        )
        cells = _CellStats(
            *(
                np.concatenate([np.delete(old, split_indices, axis=0), new])
                for old, new in zip(cells, subcells)
            )
        )
    return cells.means, cells.weights


def _rank_cells_to_split(
    cells: _CellStats, scales: np.ndarray, clusters: int
) -> np.ndarray:
    inertia_bounds = cells.weights * (
        ((cells.highs - cells.lows) * scales / 2) ** 2
    ).sum(axis=1)
    threshold = MAX_WITHIN_CELL_FRACTION * estimate_inertia(
        cells.means, cells.weights, scales, clusters
    )
    split_indices = np.flatnonzero(
        (cells.highs > cells.lows).any(axis=1) & ~(inertia_bounds < threshold)
    )
    return split_indices[np.argsort(-inertia_bounds[split_indices], kind="stable")]


def _cell_split_sql(
    features: Sequence[str],
    scales: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    split_depth: int,
    first_part: int,
) -> str:
    """Build a CASE branch that assigns subcell IDs, bisecting the widest remaining side ``split_depth`` times."""
    widths = np.where(highs > lows, np.abs((highs / 2 - lows / 2) * scales), -1.0)
    bin_counts = np.ones(len(features), dtype=int)
    for _ in range(split_depth):
        bin_counts[(widths / bin_counts).argmax()] *= 2
    predicates, id_terms = [], [str(first_part)]
    for name, low, high, num_bins, stride in zip(
        map(quoted, features),
        lows,
        highs,
        bin_counts,
        bin_counts.cumprod() // bin_counts,
    ):
        predicates.append(
            f"{name} >= {double_literal_sql(low)} AND {name} <= {double_literal_sql(high)}"
        )
        if num_bins > 1:
            # Halve the values if the width would otherwise overflow.
            factor = 0.5 if math.isinf(high - low) else 1.0
            fraction_sql = f"({name} * {factor}D - {double_literal_sql(low * factor)}) / {double_literal_sql(high * factor - low * factor)}"
            id_terms.append(
                f"least(floor({fraction_sql} * {num_bins}), {num_bins - 1}) * {stride}"
            )
    return f"WHEN {' AND '.join(predicates)} THEN {' + '.join(id_terms)}"


def _compute_cell_stats(
    points: DataFrame, features: Sequence[str], cell_id_sql: str
) -> _CellStats:
    """Group points by ``cell_id_sql`` and return per-cell statistics, sorted by cell ID."""
    quoted_cols = [quoted(name) for name in features]
    agg_exprs = [
        *(f"min({name})" for name in quoted_cols),
        *(f"max({name})" for name in quoted_cols),
        *(f"sum({name} * {DUPLICATE_COUNT})" for name in quoted_cols),
        f"sum({DUPLICATE_COUNT})",
    ]
    cells = (
        points.groupBy(F.expr(f"BIGINT({cell_id_sql}) AS cell"))
        .agg(*map(F.expr, agg_exprs))
        .toArrow()
    )
    stats = np.column_stack(cells.drop_null().sort_by("cell").columns[1:]).astype(float)
    (lows, highs, sums), weights = np.hsplit(stats[:, :-1], 3), stats[:, -1]
    # Floating-point sums depend on row order. Quantizing each mean within its cell removes that
    # noise, so the same points give the same initial centres under any partitioning.
    # The epsilon keeps simple fractions such as 1/32 from landing exactly on a rounding boundary.
    widths = np.nan_to_num(highs - lows)
    offsets = np.divide(
        sums / weights[:, None] - lows,
        widths,
        out=np.zeros_like(widths),
        where=widths > 0,
    )
    return _CellStats(
        weights,
        lows + widths * (offsets + np.pi * 1e-8).clip(0, 1).round(4),
        lows,
        highs,
    )

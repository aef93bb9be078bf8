"""Geometric median on the sphere: the point that minimises the total distance to a group of points."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractmark.functions.basics import Sql, aliased_columns, struct, with_columns
from tractmark.functions.geometry import EARTH_RADIUS_M, Vector, distance_m
from tractmark.operators.fusion import centroid
from tractmark.operators.joins import union_by_name
from tractmark.schemas import DOUBLE, build_schema
from tractmark.sources.scratch import ScratchSpace, stage

_MEDIAN_SCHEMA = build_schema(lat=DOUBLE, lon=DOUBLE, total_m=DOUBLE)
# Guaranteed bounds on the relative error of the total distance against the true minimum. The second
# applies to groups that had to be summarised.
_TOLERANCE = 4e-4
_SUMMARY_TOLERANCE = 1e-3
# Where the total distance is convex, its relative error is at most twice the norm of the mean gradient.
_GRADIENT_TOLERANCE = _TOLERANCE / 4
# These two limit only the local search. Results it cannot verify fall back to branch and bound.
_QUICK_STEPS = 200
_MAX_START_CANDIDATES = 64
_MAX_PASSES = 40
_OCTANTS = np.array([np.diag(signs) for signs in product((1.0, -1.0), repeat=3)])


class ConvergenceError(RuntimeError):
    """Raised when a geometric median does not converge to within tolerance."""


def small_group_medians(
    points: DataFrame, keys: Sequence[str], lat: Sql, lon: Sql
) -> DataFrame:
    """Return each group's median as ``n_pts``, ``lat``, ``lon`` and ``total_m``. A group must fit in one row."""
    member = struct(lat=lat, lon=lon, weight="1D")
    groups = points.groupBy(*keys).agg(
        *aliased_columns(members=f"sort_array(collect_list({member}))")
    )
    medians = groups.select(
        *keys,
        *aliased_columns(n_pts="bigint(size(members))"),
        _median_column("members"),
    )
    return medians.select(*keys, "n_pts", "median.*")


def group_medians(
    points: DataFrame, keys: Sequence[str], lat: Sql, lon: Sql
) -> DataFrame:
    """Like :func:`small_group_medians`, but for groups of any size. Keys must not be null.

    Each pass reduces a group to a bounded summary, with one weighted point per direction and distance
    band from the current estimate, and computes the summary's median. The summary also gives a lower
    bound on the true total distance everywhere on the sphere. An estimate has converged once no point
    can improve on it by more than the tolerance.
    Raises :class:`ConvergenceError` if any group fails to converge.
    """
    initial_estimate = f"coalesce({centroid('lat', 'lon')}, min(struct(lon, lat)))"
    is_converged = (
        f"is_proven AND total_m <= (1 + {_TOLERANCE}) * median.total_m + 1e-6 * n"
    )
    target_bound = F.expr(
        f"(total_m - 1e-6 * n) / (1 + {_SUMMARY_TOLERANCE}) / {EARTH_RADIUS_M}"
    )
    solver_cols = _median_column("members"), F.arrow_udf(
        _verify_lower_bounds, "boolean"
    )("members", target_bound).alias("is_proven")
    with ScratchSpace(points.sparkSession) as scratch:
        points = scratch.stage(points.select(*keys, *aliased_columns(lat=lat, lon=lon)))
        estimates, converged_dfs = (
            scratch.stage(
                points.groupBy(*keys).agg(*aliased_columns(former=initial_estimate))
            ),
            [],
        )
        for _ in range(_MAX_PASSES):
            summaries = _summarize_groups(points.join(estimates, list(keys)), keys)
            medians = scratch.stage(
                summaries.select(*keys, "former", "n", "total_m", *solver_cols)
            )
            converged_dfs.append(medians.filter(is_converged))
            estimates = medians.filter(f"NOT ({is_converged})").selectExpr(
                *keys, "median AS former"
            )
            if estimates.isEmpty():
                output_cols = [
                    *keys,
                    "n AS n_pts",
                    "former.lat",
                    "former.lon",
                    "total_m",
                ]
                return stage(
                    union_by_name(df.selectExpr(*output_cols) for df in converged_dfs)
                )
    raise ConvergenceError(
        f"some medians were not within their bound after {_MAX_PASSES} passes"
    )


def _summarize_groups(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each group's points by direction and distance band from its previous estimate, ``former``."""
    offset = Vector.of("offset")
    offset_from_estimate = Vector.toward("lat", "lon") - Vector.toward(
        "former.lat", "former.lon"
    )
    sector_cols = aliased_columns(
        band=f"floor(4 * log2({offset.length()}) + 32 * asin(least({offset.length()} / 2, 1)))",
        direction=(offset.unit() * "64").each("rint").struct(),
    )
    total_m = f"sum({distance_m('lat', 'lon', 'former.lat', 'former.lon')})"
    resultant = f"least({Vector.toward('lat', 'lon').each('avg').length()}, 1)"
    member = struct(
        lat="middle.lat", lon="middle.lon", weight="double(n)", resultant="resultant"
    )
    return (
        with_columns(points, offset=offset_from_estimate.struct())
        .groupBy(*keys, "former", *sector_cols)
        .agg(
            *aliased_columns(
                middle=centroid("lat", "lon"),
                n="count(*)",
                total_m=total_m,
                resultant=resultant,
            )
        )
        .groupBy(*keys, "former")
        .agg(
            *aliased_columns(
                members=f"sort_array(collect_list({member}))",
                n="sum(n)",
                total_m="sum(total_m)",
            )
        )
    )


def _median_column(members: str) -> Column:
    return F.arrow_udf(_solve_batch, _MEDIAN_SCHEMA)(members).alias("median")


def _solve_batch(groups: pa.Array) -> pa.Array:
    """Compute a batch of medians, vectorising equal-sized groups as arrays of shape (groups, points)."""
    sizes = groups.value_lengths().to_numpy()
    offsets = np.cumsum(sizes) - sizes
    columns = [field.to_numpy() for field in groups.flatten().flatten()[:3]]
    medians = np.empty((3, len(sizes)))
    for size in np.unique(sizes):
        group_idx = np.flatnonzero(sizes == size)
        member_idx = offsets[group_idx, None] + np.arange(size)
        medians[:, group_idx] = _solve_medians(
            *(column[member_idx] for column in columns)
        )
    return pa.StructArray.from_arrays(list(medians), _MEDIAN_SCHEMA.names)


def _solve_medians(lat: np.ndarray, lon: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute each median starting from the best sampled input point, returned unchanged unless improved on."""
    points = _unit_vectors(lat, lon)
    rows = np.arange(len(lat))
    candidate_idx = np.unique(
        np.linspace(0, lat.shape[1] - 1, _MAX_START_CANDIDATES).astype(int)
    )
    candidate_totals = np.stack(
        [_total(points[:, idx], points, weights) for idx in candidate_idx]
    )
    start_idx = candidate_idx[candidate_totals.argmin(axis=0)]
    start_totals = candidate_totals.min(axis=0)
    estimates, totals = _run_weiszfeld(points[rows, start_idx], points, weights)

    # If the points span more than a quarter of a great circle, there can be several local minima.
    is_convex = _angles(estimates, points).max(axis=1) <= np.pi / 4
    for row in np.flatnonzero(
        ~is_convex
        | (_weiszfeld_step(estimates, points, weights)[1] > _GRADIENT_TOLERANCE)
    ):
        start = _search_sphere(estimates[row], points[row], weights[row])
        (estimates[row],), (totals[row],) = _run_weiszfeld(
            start[None], points[row, None], weights[row, None]
        )

    is_improved, (x, y, z) = totals < start_totals * (1 - 1e-9), estimates.T
    refined = (
        np.degrees(np.arctan2(z, np.hypot(x, y))),
        np.degrees(np.arctan2(y, x)),
        totals * EARTH_RADIUS_M,
    )
    return np.where(
        is_improved,
        refined,
        (lat[rows, start_idx], lon[rows, start_idx], start_totals * EARTH_RADIUS_M),
    )


def _search_sphere(
    best: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Find the global minimum to within tolerance by branch and bound over spherical triangles."""
    best_total = _total(best[None], points, weights)[0]
    pending = _OCTANTS
    batch_size = 2**16 // len(points) + 1
    while len(pending):
        triangles = pending[:batch_size]
        pending = pending[batch_size:]
        centres, radii, angles, lower_bounds = _compute_triangle_bounds(
            triangles, points, weights
        )
        totals = angles @ weights
        if totals.min() < best_total:
            best = centres[totals.argmin()]
            best_total = totals.min()
        needs_split = lower_bounds * (1 + _TOLERANCE) < best_total
        pending = np.concatenate(
            [
                pending,
                *_subdivide_triangles(triangles[needs_split & (radii[:, 0] > 1e-15)]),
            ]
        )
    return best


def _verify_lower_bounds(summaries: pa.Array, goals: pa.Array) -> pa.Array:
    results = []
    for summary, target_bound in zip(summaries, goals.to_pylist()):
        lat, lon, weights, resultants = map(np.asarray, summary.values.flatten())
        results.append(
            target_bound <= 0
            or is_lower_bound(
                target_bound, _unit_vectors(lat, lon), weights, resultants
            )
        )
    return pa.array(results, pa.bool_())


def is_lower_bound(
    target_bound: float, points: np.ndarray, weights: np.ndarray, resultants: np.ndarray
) -> bool:
    """Return whether ``target_bound`` is a provable global lower bound on the total angle to the summarised points.

    The mean of a set of unit vectors has a direction and a resultant length R. By convexity of chord length,
    their mean angle from a point at angle d to that direction is at least 2 asin(sqrt(R) sin(d / 2)).
    """

    def compute_error_bounds(angles: np.ndarray) -> np.ndarray:
        return (
            angles - 2 * np.arcsin(np.sqrt(resultants) * np.sin(angles / 2))
        ) @ weights

    pending = _OCTANTS
    batch_size = 2**16 // len(points) + 1
    while len(pending):
        triangles = pending[:batch_size]
        pending = pending[batch_size:]
        _, radii, angles, lower_bounds = _compute_triangle_bounds(
            triangles, points, weights
        )
        if (angles @ weights - compute_error_bounds(angles) < target_bound).any():
            return False
        needs_split = (
            lower_bounds - compute_error_bounds(np.minimum(angles + radii, np.pi))
            < target_bound
        )
        pending = np.concatenate(
            [
                pending,
                *_subdivide_triangles(triangles[needs_split & (radii[:, 0] > 1e-15)]),
            ]
        )
    return True


def _compute_triangle_bounds(
    triangles: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each triangle's centre, radius, centre-to-point angles and lower bound on the total angle."""
    centres = _normalize(triangles.sum(axis=1))
    radii = _angles(centres, triangles).max(axis=1, keepdims=True)
    angles = _angles(centres, points)
    # A distance drops below its linear approximation only beyond 90 degrees, and its slope never exceeds 1.
    curvature_terms = (
        np.maximum(-1 / np.tan(np.minimum(angles + radii, np.pi)), 0) * radii / 2
    )
    neg_gradients = np.einsum(
        "gp,gpk->gk", weights * (curvature_terms < 1), _tangents(centres, points)
    )
    max_decrease = radii[:, 0] * (
        _lengths(neg_gradients) + np.minimum(curvature_terms, 1) @ weights
    )
    return centres, radii, angles, angles @ weights - max_decrease


def _subdivide_triangles(triangles: np.ndarray) -> list[np.ndarray]:
    a, b, c = triangles.swapaxes(0, 1)
    ab = _normalize(a + b)
    bc = _normalize(b + c)
    ca = _normalize(c + a)
    return [
        np.stack(vertices, 1)
        for vertices in ((a, ab, ca), (b, bc, ab), (c, ca, bc), (ab, bc, ca))
    ]


def _run_weiszfeld(
    estimates: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Weiszfeld's algorithm, trying longer steps and momentum to speed up ill-conditioned cases."""
    estimates, previous, totals = (
        estimates.copy(),
        estimates.copy(),
        _total(estimates, points, weights),
    )
    active = np.arange(len(estimates))
    for _ in range(_QUICK_STEPS):
        step, grad_norm = _weiszfeld_step(
            estimates[active], points[active], weights[active]
        )
        active, step = (
            active[grad_norm > _GRADIENT_TOLERANCE],
            step[grad_norm > _GRADIENT_TOLERANCE],
        )
        if not active.size:
            break
        current, active_points, active_weights = (
            estimates[active],
            points[active],
            weights[active],
        )
        momentum = current + step - previous[active]
        trial_steps = [step * k for k in (1, 2, 8, 64)] + [
            step + momentum * k for k in (0.5, 2, 8)
        ]
        trials = _normalize(current + np.stack(trial_steps))
        trial_totals = np.stack(
            [_total(trial, active_points, active_weights) for trial in trials]
        )
        best_trials = trials[trial_totals.argmin(axis=0), np.arange(len(active))]
        is_improved = trial_totals.min(axis=0) < totals[active]
        previous[active] = current
        active = active[is_improved]
        estimates[active], totals[active] = (
            best_trials[is_improved],
            trial_totals.min(axis=0)[is_improved],
        )
    return estimates, totals


def _weiszfeld_step(
    estimates: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the step and mean gradient norm. Points at the estimate damp the step (Vardi and Zhang, 2000)."""
    angles = _angles(estimates, points)
    masked_weights = np.where(angles > 1e-15, weights, 0.0)
    neg_gradients = np.einsum(
        "gp,gpk->gk", masked_weights, _tangents(estimates, points)
    )
    subgrad_norm = np.maximum(
        _lengths(neg_gradients) - (weights - masked_weights).sum(axis=1), 0.0
    )
    inv_distance_sum = np.maximum(
        (masked_weights / np.maximum(angles, 1e-15)).sum(axis=1), 1e-300
    )
    return _normalize(neg_gradients) * (subgrad_norm / inv_distance_sum)[
        :, None
    ], subgrad_norm / weights.sum(axis=1)


def _unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    phi, theta = np.radians(lat), np.radians(lon)
    return np.stack(
        [np.cos(phi) * np.cos(theta), np.cos(phi) * np.sin(theta), np.sin(phi)], -1
    )


def _tangents(origins: np.ndarray, points: np.ndarray) -> np.ndarray:
    offsets = points - origins[:, None]
    return _normalize(
        offsets
        - np.einsum("gpk,gk->gp", offsets, origins)[..., None] * origins[:, None]
    )


def _total(origins: np.ndarray, points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (weights * _angles(origins, points)).sum(axis=1)


def _angles(origins: np.ndarray, points: np.ndarray) -> np.ndarray:
    return 2 * np.arcsin(np.minimum(_lengths(points - origins[:, None]) / 2, 1.0))


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...k,...k->...", vectors, vectors))


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(_lengths(vectors), 1e-300)[..., None]

"""Brute-force spherical geometry, used as a reference implementation in tests."""

import numpy as np

RADIUS_M = 6_371_010


def to_unit_vectors(points) -> np.ndarray:
    """Convert (lon, lat) pairs, or dicts with those keys, to unit vectors."""
    pairs = [(p["lon"], p["lat"]) if isinstance(p, dict) else tuple(p) for p in points]
    lon, lat = np.radians(np.array(pairs, dtype=float).reshape(-1, 2)).T
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )


def pairwise_distances_m(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the matrix of great-circle distances in metres between two sets of unit vectors."""
    sines = np.linalg.norm(np.cross(left[:, None], right[None]), axis=2)
    return RADIUS_M * np.arctan2(sines, left @ right.T)


def contains_points(geometry: list, points: np.ndarray) -> np.ndarray:
    """Return a mask of the unit vectors inside the geometry, by winding number. Undefined on boundaries."""
    in_geometry = np.zeros(len(points), dtype=bool)
    for exterior, *holes in geometry:
        in_polygon = _ring_contains(to_unit_vectors(exterior), points)
        for hole in holes:
            in_polygon &= ~_ring_contains(to_unit_vectors(hole), points)
        in_geometry |= in_polygon
    return in_geometry


def geometries_intersect(geometry: list, other: list) -> bool:
    """Return whether two nearby geometries touch or cross, or one contains the other."""
    (a, b), (c, d) = _edges(geometry), _edges(other)
    if (
        contains_points(geometry, c).any()
        or contains_points(other, a).any()
        or pairwise_distances_m(a, c).min() == 0
    ):
        return True
    normals_ab = np.cross(a, b - a)
    normals_cd = np.cross(c, d - c)
    return bool(
        (
            ((normals_ab @ c.T) * (normals_ab @ d.T) < 0)
            & ((a @ normals_cd.T) * (b @ normals_cd.T) < 0)
        ).any()
    )


def min_total_distance_m(points: np.ndarray) -> float:
    """Return the minimum sum of distances to the points found by a multi-start, coarse-to-fine grid search."""
    grid_offsets = np.stack(np.meshgrid(*[np.linspace(-1, 1, 9)] * 2), axis=-1).reshape(
        -1, 2
    )
    local_minima = []
    for start in points[:: max(len(points) // 12, 1)]:
        best = start
        radius = min(pairwise_distances_m(start[None], points).max() / RADIUS_M, 1.0)
        for _ in range(30):
            candidates = best + radius * grid_offsets @ np.linalg.svd(best[None])[2][1:]
            candidates /= np.linalg.norm(candidates, axis=1, keepdims=True)
            distance_sums = pairwise_distances_m(candidates, points).sum(axis=1)
            best = candidates[distance_sums.argmin()]
            radius = radius * 0.6
        local_minima.append(distance_sums.min())
    return min(local_minima)


def _edges(geometry: list) -> tuple[np.ndarray, np.ndarray]:
    rings = [to_unit_vectors(ring) for polygon in geometry for ring in polygon]
    return np.concatenate([ring[:-1] for ring in rings]), np.concatenate(
        [r[1:] for r in rings]
    )


def _ring_contains(ring: np.ndarray, points: np.ndarray) -> np.ndarray:
    bounding_radius = np.linalg.norm(ring - ring[0], axis=1).max()
    mask = np.linalg.norm(points - ring[0], axis=1) <= bounding_radius
    candidates = points[mask]
    offsets = ring[None] - candidates[:, None]
    offsets -= (
        np.einsum("svk,sk->sv", offsets, candidates)[..., None] * candidates[:, None]
    )
    a, b = offsets[:, :-1], offsets[:, 1:]
    angles = np.arctan2(
        np.einsum("svk,sk->sv", np.cross(a, b), candidates), (a * b).sum(axis=2)
    )
    mask[mask] = np.abs(angles.sum(axis=1)) > np.pi
    return mask

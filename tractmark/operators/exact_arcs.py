"""Find edge intersections, and the polygons on each side of the resulting pieces, in exact arithmetic.

Vertices and intersection points are represented as integer vectors. All tasks therefore agree on
orientation tests and point equality, even for arbitrarily thin slivers.
"""

import hashlib
import math
import random
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

ExactVector = tuple[int, int, int]
Point = Sequence[float]

# In radians (about 6 cm). Splitting an edge takes every border within this distance into account.
NEAR_TOLERANCE = 1e-8

_SCALE = 2**62
_BEARING_BYTES = 48
_LEFT, _RIGHT = 1, -1


class Arc:
    """An edge of the polygon ``owner``, between the two (lon, lat) endpoints in ``ends``."""

    def __init__(self, owner: int, ends: Sequence[Point]):
        self.owner, self.ends = owner, ends
        self.a, self.b = map(_to_exact_vector, ends)
        self.normal = _cross(self.a, self.b)

    def runs_through(self, point: ExactVector) -> bool:
        subarc_normals = _cross(self.a, point), _cross(point, self.b)
        return not _dot(self.normal, point) and all(
            _dot(normal, self.normal) > 0 for normal in subarc_normals
        )

    def crossing(self, normal: ExactVector, side: int) -> ExactVector | None:
        """Return the intersection, if any, with a great circle shifted infinitesimally toward ``side``."""
        height_a = side * _dot(normal, self.a)
        height_b = side * _dot(normal, self.b)
        if (height_a > 0) == (height_b > 0):
            return None
        return _linear_combination(self.a, abs(height_b), self.b, abs(height_a))

    def separates(self, start: ExactVector, end: ExactVector) -> bool:
        if _dot(self.normal, start) * _dot(self.normal, end) >= 0:
            return False
        intersection = self.crossing(_cross(start, end), _LEFT)
        return intersection is not None and _dot(intersection, end) > 0


class SplitEdge:
    """An arc split at its intersections with the arcs in ``near``, which must include the arc itself."""

    def __init__(self, arc: Arc, near: Sequence[Arc]):
        self._normal, self._near = arc.normal, near
        self._middle = _linear_combination(arc.a, 1, arc.b, 1)
        self._ahead = _cross(self._normal, self._middle)
        self._start, self._end = self._position(arc.a), self._position(arc.b)
        self._places: dict[Fraction, ExactVector] = {}
        self._corners: dict[Fraction, Point] = {}
        self._touched: dict[Fraction, set[int]] = defaultdict(set)
        # The polygons entered or exited at each position, per side.
        self._changes = {side: defaultdict(set) for side in (_LEFT, _RIGHT)}
        for other in near:
            self._meet(other)

    def pieces(self) -> Iterator[dict]:
        """Yield the pieces between split points, with a nearby ``probe`` point that is clear of all borders.

        ``left`` and ``right`` list the polygons that contain either that side or the probe, but not both.
        A point-in-polygon test on the probe, even in floating point, therefore resolves both sides.
        """
        positions = sorted(self._places)
        on_first_piece = _linear_combination(
            self._places[positions[0]], 1, self._places[positions[1]], 1
        )
        probe = self._probe(on_first_piece)
        probe_vector = _to_exact_vector(probe)
        probe_side = set()
        coincident = set()
        for other in self._near:
            if other.separates(probe_vector, on_first_piece):
                probe_side ^= {other.owner}
            elif other.runs_through(on_first_piece):
                coincident ^= {other.owner}
        far_side = probe_side ^ coincident
        left, right = (
            (probe_side, far_side)
            if _dot(self._normal, probe_vector) > 0
            else (far_side, probe_side)
        )
        for start, end in pairwise(positions):
            yield {
                "start": self._tip(start, 1),
                "end": self._tip(end, -1),
                "path": [self._vertex(start), self._vertex(end)],
                "probe": probe,
                "left": list(left),
                "right": list(right),
                "touched": list(self._touched[start] | self._touched[end]),
            }
            left = left ^ self._changes[_LEFT][end]
            right = right ^ self._changes[_RIGHT][end]

    def _meet(self, other: Arc) -> None:
        for point, lon_lat in zip((other.a, other.b), other.ends):
            if (
                not _dot(self._normal, point)
                and (position := self._cut_at(point, other)) is not None
            ):
                self._corners[position] = lon_lat
        for side, changes in self._changes.items():
            point = other.crossing(self._normal, side)
            if point and (position := self._cut_at(point, other)) is not None:
                changes[position] ^= {other.owner}

    def _cut_at(self, point: ExactVector, other: Arc) -> Fraction | None:
        """Record a split at a point on the great circle and return its position, or None if it is off the edge."""
        if not self._start <= (position := self._position(point)) <= self._end:
            return None
        self._places[position] = point
        self._touched[position].add(other.owner)
        return position

    def _probe(self, point: ExactVector) -> tuple[float, float]:
        """Rejection-sample a probe within ``NEAR_TOLERANCE`` of ``point``. Most candidates clear all borders."""
        rng = random.Random(0)
        normals = [_normalize(other.normal) for other in self._near]
        while True:
            candidate = [
                coord + rng.uniform(-NEAR_TOLERANCE, NEAR_TOLERANCE) / 2
                for coord in _normalize(point)
            ]
            if all(
                abs(_dot(normal, candidate)) > NEAR_TOLERANCE / 16 / len(normals)
                for normal in normals
            ):
                return _to_lon_lat(candidate)

    def _vertex(self, position: Fraction) -> tuple[float, float]:
        return tuple(
            self._corners.get(position)
            or _to_lon_lat(_reduce_by_gcd(self._places[position]))
        )

    def _tip(self, position: Fraction, direction: int) -> dict:
        """Return a piece's endpoint as a hash of its location and the bearing of the piece from there."""
        point = x, y, _ = _reduce_by_gcd(self._places[position])
        east = (-y, x, 0)
        heading = _cross(self._normal, point)
        eastward = _dot(heading, east) * max(map(abs, point))
        northward = _dot(heading, _cross(point, east))
        angle = _pseudo_angle(direction * eastward, direction * northward)
        return {
            "place": hashlib.blake2b(repr(point).encode(), digest_size=16).digest(),
            "bearing": int((angle + 2) * 256**_BEARING_BYTES / 5).to_bytes(
                _BEARING_BYTES
            ),
        }

    def _position(self, point: ExactVector) -> Fraction:
        return _pseudo_angle(_dot(point, self._middle), _dot(point, self._ahead))


def is_same_point(point: Point, other: Point) -> bool:
    return not any(_cross(_to_exact_vector(point), _to_exact_vector(other)))


def _to_exact_vector(point: Point) -> ExactVector:
    """Convert (lon, lat) to an integer vector. Products are exact, so vertices on a meridian are coplanar."""
    lon, lat = (math.radians(-180 if degrees == 180 else degrees) for degrees in point)
    factors = math.cos(lat), math.sin(lat), math.cos(lon), math.sin(lon)
    cos_lat, sin_lat, cos_lon, sin_lon = (int(factor * _SCALE) for factor in factors)
    return cos_lat * cos_lon, cos_lat * sin_lon, sin_lat * _SCALE


def _to_lon_lat(vector: Sequence[float]) -> tuple[float, float]:
    x, y, z = vector
    return math.degrees(math.atan2(y, x)), math.degrees(math.atan2(z, math.hypot(x, y)))


def _normalize(vector: ExactVector) -> list[float]:
    length = math.hypot(*vector)
    return [coord / length for coord in vector]


def _reduce_by_gcd(vector: ExactVector) -> ExactVector:
    divisor = math.gcd(*vector)
    return tuple(coord // divisor for coord in vector)


def _pseudo_angle(x: int, y: int) -> Fraction:
    """Return a value in (-2, 2] that increases monotonically with the angle of (x, y)."""
    ratio = Fraction(y, abs(x) + abs(y))
    return ratio if x >= 0 else (2 if y >= 0 else -2) - ratio


def _dot(u: ExactVector, v: ExactVector) -> int:
    return u[0] * v[0] + u[1] * v[1] + u[2] * v[2]


def _cross(u: ExactVector, v: ExactVector) -> ExactVector:
    return (
        u[1] * v[2] - u[2] * v[1],
        u[2] * v[0] - u[0] * v[2],
        u[0] * v[1] - u[1] * v[0],
    )


def _linear_combination(
    u: ExactVector, u_weight: int, v: ExactVector, v_weight: int
) -> ExactVector:
    return tuple(u_weight * u_i + v_weight * v_i for u_i, v_i in zip(u, v))

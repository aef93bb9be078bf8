"""SQL expressions for spherical geometry. Coordinates are in degrees and distances in metres."""

from collections.abc import Iterator
from dataclasses import dataclass

from tractmark.functions.basics import Sql, struct

EARTH_RADIUS_M = 6_371_010


def is_point(lat: Sql, lon: Sql) -> Sql:
    """Check that both coordinates are in range; false or null otherwise, including for NaN."""
    return f"(abs({lat}) <= 90 AND abs({lon}) <= 180)"


def point(lat: Sql, lon: Sql) -> Sql:
    """Build a ``struct<lon, lat>``, the vertex type used in geometries."""
    return struct(lon=lon, lat=lat)


def point_or_null(lat: Sql, lon: Sql) -> Sql:
    return f"if({is_point(lat, lon)}, {point(lat, lon)}, NULL)"


def wrap_longitude(lon: Sql) -> Sql:
    """Normalize longitude 180 to -180 so that every meridian has a single representation."""
    return f"if({lon} = 180, -180D, {lon})"


def distance_m(lat_a: Sql, lon_a: Sql, lat_b: Sql, lon_b: Sql) -> Sql:
    """Compute the great-circle distance with the haversine formula; null unless both points are valid."""
    lat_term = f"pow(sin(radians({lat_b} - ({lat_a})) / 2), 2)"
    lon_term = f"pow(sin(radians({lon_b} - ({lon_a})) / 2), 2)"
    chord = f"2 * sqrt({lat_term} + cos(radians({lat_a})) * cos(radians({lat_b})) * {lon_term})"
    return f"if({is_point(lat_a, lon_a)} AND {is_point(lat_b, lon_b)}, {chord_to_arc_m(chord)}, NULL)"


def chord_to_arc_m(chord: Sql) -> Sql:
    """Convert the chord length between two unit vectors to a great-circle distance."""
    # Rounding can push the chord between antipodal points above 2, where asin returns NaN.
    return f"({2 * EARTH_RADIUS_M} * nanvl(asin(({chord}) / 2), pi() / 2))"


def vertices(geometry: Sql) -> Sql:
    """Flatten a geometry into an array of all its vertices, including each ring's closing vertex."""
    return f"flatten(flatten({geometry}))"


def hole_count(geometry: Sql) -> Sql:
    return f"(size(flatten({geometry})) - size({geometry}))"


def antimeridian_crossings(ring: Sql) -> Sql:
    """The number of edges of a closed ring that cross the antimeridian; odd around a pole."""
    return f"size(filter({ring}, (vertex, i) -> abs(vertex.lon - get({ring}, i - 1).lon) > 180))"


def next_vertices(ring: Sql) -> Sql:
    """Rotate the ring left by one vertex, so that zipping it with the original yields the edges."""
    return f"concat(slice({ring}, 2, size({ring})), slice({ring}, 1, 1))"


def area_m2(geometry: Sql) -> Sql:
    """Compute the total area of all polygons minus their holes, regardless of winding order.

    Each edge forms a signed triangle with the ring's first vertex (Van Oosterom and Strackee, 1983).
    """
    first = Vector.of("corners[0]")
    a = Vector.of("a")
    b = Vector.of("b")
    # Use offsets from the first vertex to preserve precision for small rings.
    triple_product = first.dot((a - first).cross(b - first))
    spherical_excess = (
        f"2 * atan2({triple_product}, 1 + {first.dot(a)} + {a.dot(b)} + {b.dot(first)})"
    )

    def sum_array(values: Sql) -> Sql:
        return f"aggregate({values}, 0D, (so_far, number) -> so_far + number)"

    ring_area = sum_array(
        f"zip_with(corners, {next_vertices('corners')}, (a, b) -> {spherical_excess})"
    )
    vector = Vector.toward("vertex.lat", "vertex.lon").struct()
    rings = f"transform(polygon, ring -> transform(ring, vertex -> {vector}))"
    polygon_area = sum_array(
        f"transform({rings}, (corners, ring_no) -> if(ring_no = 0, 1, -1) * abs({ring_area}))"
    )
    return f"({EARTH_RADIUS_M**2}D * {sum_array(f'transform({geometry}, polygon -> {polygon_area})')})"


@dataclass(frozen=True)
class Vector:
    """An Earth-centred 3D vector whose components are SQL expressions."""

    x: Sql
    y: Sql
    z: Sql

    @classmethod
    def toward(cls, lat: Sql, lon: Sql) -> "Vector":
        """Build the unit vector for a latitude and longitude."""
        lat, lon = f"radians({lat})", f"radians({lon})"
        return cls(
            f"(cos({lat}) * cos({lon}))", f"(cos({lat}) * sin({lon}))", f"sin({lat})"
        )

    @classmethod
    def of(cls, column: Sql) -> "Vector":
        """Build a vector from a struct column created by :meth:`struct`."""
        return cls(f"{column}.x", f"{column}.y", f"{column}.z")

    def struct(self) -> Sql:
        return struct(x=self.x, y=self.y, z=self.z)

    def each(self, function_name: str) -> "Vector":
        """Apply the named SQL function or aggregate to each component."""
        return Vector(*(f"{function_name}({component})" for component in self))

    def __iter__(self) -> Iterator[Sql]:
        return iter((self.x, self.y, self.z))

    def __add__(self, other: "Vector") -> "Vector":
        return Vector(*(f"({left} + {right})" for left, right in zip(self, other)))

    def __sub__(self, other: "Vector") -> "Vector":
        return Vector(*(f"({left} - {right})" for left, right in zip(self, other)))

    def __mul__(self, factor: Sql) -> "Vector":
        return Vector(*(f"({component} * ({factor}))" for component in self))

    def dot(self, other: "Vector") -> Sql:
        return (
            f"({' + '.join(f'{left} * {right}' for left, right in zip(self, other))})"
        )

    def cross(self, other: "Vector") -> "Vector":
        return Vector(
            f"({self.y} * {other.z} - {self.z} * {other.y})",
            f"({self.z} * {other.x} - {self.x} * {other.z})",
            f"({self.x} * {other.y} - {self.y} * {other.x})",
        )

    def length(self) -> Sql:
        return f"sqrt({' + '.join(f'pow({component}, 2)' for component in self)})"

    def unit(self) -> "Vector":
        """Normalize to unit length; the zero vector yields null components."""
        return self * f"try_divide(1, {self.length()})"

    def point(self) -> Sql:
        """Convert to a ``struct<lon, lat>`` point. The vector need not be normalized."""
        lat = f"degrees(atan2({self.z}, hypot({self.x}, {self.y})))"
        return point(lat, f"degrees(atan2({self.y}, {self.x}))")

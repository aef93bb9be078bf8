"""Represent borders as tables of great-circle edges and compute point-to-border distances."""

from pyspark.sql import DataFrame

from tractmark.functions.basics import (
    Sql,
    evaluate_once,
    aliased_columns,
    struct,
    with_columns,
)
from tractmark.functions.geometry import (
    Vector,
    chord_to_arc_m,
    next_vertices,
    point,
    wrap_longitude,
)
from tractmark.operators.joins import broadcast_if_small, skew_join
from tractmark.sources.scratch import stage

# Cell width as a multiple of the area's mean edge length, subject to a cap on cells per area.
_EDGES_PER_CELL = 4
_MAX_CELLS_ALONG_BORDER = 256


def border_edges(areas: DataFrame) -> DataFrame:
    """Explode ``geometry`` into one row per ring edge, oriented by :func:`orient_west_to_east`."""
    other_columns = [name for name in areas.columns if name != "geometry"]
    return orient_west_to_east(
        areas.selectExpr(*other_columns, "explode(flatten(geometry)) AS a")
        .transform(with_columns, b=next_vertices("a"))
        .selectExpr(*other_columns, "inline(arrays_zip(a, b))")
    )


def orient_west_to_east(edges: DataFrame) -> DataFrame:
    """Make ``a`` the western endpoint of each edge and ``b`` the eastern; drop zero-length edges.

    The order is independent of ring direction, so adjacent areas represent a shared edge
    identically and get the same result from every test against it.
    """
    wrapped = {end: point(f"{end}.lat", wrap_longitude(f"{end}.lon")) for end in "ab"}
    is_eastward = "(a < b) != (abs(a.lon - b.lon) > 180)"
    return (
        with_columns(edges, **wrapped)
        .filter("a != b")
        .transform(
            with_columns, a=f"if({is_eastward}, a, b)", b=f"if({is_eastward}, b, a)"
        )
    )


def with_axes(edges: DataFrame) -> DataFrame:
    """Add ``axes``: unit vectors to the ``middle`` of the edge, ``along`` it and to its ``left``.

    The endpoints are ``middle * half_cos`` minus and plus ``along * half_sin``.
    """
    start = Vector.toward("a.lat", "a.lon")
    end = Vector.toward("b.lat", "b.lon")
    total = Vector.of("_total")
    chord = Vector.of("_chord")
    middle = Vector.of("_middle")
    left = Vector.of("_left")
    axes = struct(
        middle="_middle",
        along=left.cross(middle).struct(),
        left="_left",
        half_sin=f"{chord.length()} / 2",
        half_cos=f"{total.length()} / 2",
    )
    temp_columns = aliased_columns(
        _total=(end + start).struct(),
        _chord=(end - start).struct(),
        _middle=total.unit().struct(),
        _normal=middle.cross(chord).struct(),
        _left=Vector.of("_normal").unit().struct(),
    )
    return edges.select("*", *temp_columns).select(
        *edges.columns, *aliased_columns(axes=evaluate_once(axes))
    )


def chord_to_edge(vector: Vector, axes: Sql) -> Sql:
    """Return the chord distance from a unit vector to the nearest point on an edge."""
    up, along, left = (
        vector.dot(Vector.of(f"{axes}.{axis}")) for axis in ("middle", "along", "left")
    )
    half_sin = f"{axes}.half_sin"
    half_cos = f"{axes}.half_cos"
    projects_onto_edge = f"abs({along}) * {half_cos} <= {up} * {half_sin}"
    to_arc = f"pow(sqrt(pow({along}, 2) + pow({up}, 2)) - 1, 2)"
    to_endpoint = f"pow(abs({along}) - {half_sin}, 2) + pow({up} - {half_cos}, 2)"
    return f"sqrt(pow({left}, 2) + if({projects_onto_edge}, {to_arc}, {to_endpoint}))"


def with_border_distance(
    points: DataFrame, lat: Sql, lon: Sql, geoid: str, areas: DataFrame
) -> DataFrame:
    """Add ``border_m``, the distance from each point to the border of the area given by ``geoid``.

    Each area is divided into grid cells, and each occupied cell lists only the edges that could be nearest
    to one of its points. Points are joined to these candidates and reduced back to one row before any
    shuffle; skewed cells are salted.
    """
    cells_along_border = (
        f"least(count(*) / {_EDGES_PER_CELL}, {_MAX_CELLS_ALONG_BORDER})"
    )
    border_aggs = aliased_columns(
        _edges="collect_list(axes)",
        _width=f"degrees(2 * sum(axes.half_sin)) / {cells_along_border}",
    )
    edges = with_axes(border_edges(areas.selectExpr(f"geoid AS {geoid}", "geometry")))
    borders = stage(edges.groupBy(geoid).agg(*border_aggs))

    cell = struct(
        area=geoid, row=f"floor({lat} / _width)", strip=f"floor({lon} / _width)"
    )
    with_width = points.join(
        broadcast_if_small(borders.select(geoid, "_width")), geoid, "left"
    )
    indexed_points = stage(
        with_width.select(
            *points.columns,
            *aliased_columns(_cell=cell, _row="monotonically_increasing_id()"),
        )
    )
    extent = aliased_columns(
        _centre=Vector.toward(
            f"(min({lat}) + max({lat})) / 2", f"(min({lon}) + max({lon})) / 2"
        ).struct(),
        _diagonal=f"radians(hypot(max({lat}) - min({lat}), max({lon}) - min({lon})))",
    )
    # No point is more than half a diagonal from the centre, so its nearest edge is at most one
    # diagonal further from the centre than the centre's own nearest edge.
    search_radius = evaluate_once("array_min(_chords) + _diagonal + 1e-12")
    cells = (
        with_columns(
            indexed_points.groupBy("_cell").agg(*extent), **{geoid: "_cell.area"}
        )
        .join(borders, geoid)
        .transform(with_columns, _chords=evaluate_once(_chords_to_edges("_centre")))
        .transform(with_columns, _reach=search_radius)
        .selectExpr(
            "_cell", "filter(_edges, (axes, i) -> _chords[i] <= _reach) AS _edges"
        )
    )
    # Spark interprets array lambdas, but uses codegen for an aggregate over the exploded elements.
    nearest = (
        skew_join(
            indexed_points.select(
                "_row", "_cell", *aliased_columns(_lat=lat, _lon=lon)
            ),
            stage(cells),
            "_cell",
            "_row",
        )
        .transform(
            with_columns, _vector=evaluate_once(Vector.toward("_lat", "_lon").struct())
        )
        .selectExpr("_row", "_vector", "explode(_edges) AS axes")
        .groupBy("_row")
        .agg(
            *aliased_columns(
                _chord=f"min({chord_to_edge(Vector.of('_vector'), 'axes')})"
            )
        )
    )
    return indexed_points.join(nearest, "_row", "left").select(
        *points.columns, *aliased_columns(border_m=chord_to_arc_m("_chord"))
    )


def _chords_to_edges(vector: Sql) -> Sql:
    return f"transform(_edges, axes -> {chord_to_edge(Vector.of(vector), 'axes')})"

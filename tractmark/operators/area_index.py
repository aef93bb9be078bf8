"""Spherical point-in-polygon joins, implemented as equi-joins on grid cells.

Containment uses ray casting: a point is inside an area when a ray from it to the north pole crosses
the boundary an odd number of times. This handles holes, multipolygons and either winding order. The
layer is split into tiles, and each tile into cells according to its edge density. The index has one
row per cell and stores, for each area that intersects the cell:

* ``arcs``, the edges that pass through the cell. Only these are tested against a point.
* ``flips``, which summarize all edges north of the cell. The ray crosses such an edge if and only if
  exactly one of its endpoints lies west of the point. Shared endpoints cancel out, so only a few
  longitudes remain regardless of boundary length.

Each point matches at most one index row, so a lookup causes no join fan-out and needs no aggregation.
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tractmark.functions.basics import (
    Sql,
    evaluate_once,
    identifier,
    aliased_columns,
    struct,
    with_columns,
)
from tractmark.functions.geometry import (
    antimeridian_crossings,
    is_point,
    wrap_longitude,
)
from tractmark.operators.edges import border_edges
from tractmark.operators.grid import Grid, as_tiles, with_arcs
from tractmark.operators.joins import skew_join
from tractmark.sources.files import SharedPath
from tractmark.sources.scratch import new_scratch_path, stage

BROADCAST_LIMIT_BYTES = 256 * 2**20
# Increment whenever the meaning of the stored rows changes, so that older indexes are not opened.
INDEX_FORMAT = 1

_METADATA_FILE = "_index.json"

# 1 for a point north of the arc, -1 for one south of it, and 0 for one within about 1e-14 radians
# (under a micrometre) of it. The numerator is proportional to distance times arc length.
_SIDE_OF_ARC_SQL = """sign(rint(
    (
        _tan_lat * sin(radians(arc.east - arc.west))
        - arc.tan_west * sin(radians(arc.east - _lon))
        - arc.tan_east * sin(radians(_lon - arc.west))
    ) / (2e-14 * (radians(arc.east - arc.west) + abs(arc.tan_east - arc.tan_west)))
))"""

# 1 outside the area, -1 inside and 0 on its boundary: every ray crossing flips the sign.
# A ray through a vertex counts only for arcs that have the vertex as their western endpoint.
_SIDE_OF_AREA_SQL = f"""aggregate(
    area.arcs,
    aggregate(area.flips, 1D, (side, flip) -> if(flip <= _lon, -side, side)),
    (side, arc) -> CASE
        WHEN _lon < arc.west OR _lon > arc.east THEN side
        WHEN _lon < arc.east THEN side * {_SIDE_OF_ARC_SQL}
        WHEN arc.west < arc.east THEN if(abs(_tan_lat - arc.tan_east) < 1e-14, 0D, side)
        ELSE if(_tan_lat >= arc.tan_west AND _tan_lat <= arc.tan_east, 0D, side)
    END
)"""

# Validation error for a ``geometry`` that cannot be indexed, or null if it is valid.
GEOMETRY_ERROR_SQL = f"""CASE
    WHEN exists(flatten(geometry), ring -> array_max(ring.lat) > 90 OR array_min(ring.lat) < -90
            OR array_max(ring.lon) > 180 OR array_min(ring.lon) < -180)
        THEN 'is not in degrees of longitude and latitude'
    WHEN exists(flatten(geometry), ring -> {antimeridian_crossings("ring")} % 2 = 1)
        THEN 'goes around a pole'
END"""

_VALIDATED_GEOMETRY_SQL = f"""if(
    {GEOMETRY_ERROR_SQL} IS NULL, geometry, raise_error(concat('area ', string(label), ' ', {GEOMETRY_ERROR_SQL}))
)"""

_ALL_CONTAINING_AREAS_SQL = (
    f"coalesce(filter(_areas, area -> {_SIDE_OF_AREA_SQL} <= 0).label, array())"
)

# Starts from a null of the label's type and short-circuits once an area contains the point.
_FIRST_CONTAINING_AREA_SQL = f"""aggregate(
    _areas,
    get(_areas, -1).label,
    (found, area) -> coalesce(found, if({_SIDE_OF_AREA_SQL} <= 0, area.label, NULL))
)"""


@dataclass(frozen=True, eq=False)
class _IndexTable:
    """A lookup table with one row per ``key`` and a flag for whether it is small enough to broadcast."""

    rows: DataFrame
    key: str
    is_small: bool

    def add_to(self, points: DataFrame) -> DataFrame:
        hint = "broadcast" if self.is_small else "merge"
        # A streaming DataFrame cannot be sampled to detect skewed keys.
        if self.is_small or points.isStreaming:
            return points.join(self.rows.hint(hint), self.key, "left")
        points_with_id = stage(
            points.selectExpr("*", "monotonically_increasing_id() AS _point_no")
        )
        return skew_join(
            points_with_id, self.rows, self.key, "_point_no", "left", hint
        ).drop("_point_no")


@dataclass(frozen=True, eq=False)
class AreaIndex:
    """A stored grid index of a polygon layer. Areas include their boundary and may overlap.

    An index whose measured size is within the limit is broadcast, which avoids shuffling the
    points. A larger one uses a shuffle join, salting skewed cells and missing points.
    """

    tile_level: int
    tiles: _IndexTable
    cells: _IndexTable
    path: SharedPath

    @classmethod
    def build(
        cls,
        areas: DataFrame,
        label: Sql,
        tile_level: int = 4,
        arcs_per_cell: float = 6,
        broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
        path: SharedPath | None = None,
    ) -> "AreaIndex":
        """Index the ``geometry`` of ``areas``, writing to the new directory ``path`` (default: scratch space).

        ``label`` is the value lookups return. It must uniquely identify each area, and may be a struct
        with attributes after the key. There are ``2 ** tile_level`` tiles per degree. ``tile_level``
        and ``arcs_per_cell`` trade index size against lookup cost per point; neither affects the
        results.
        """
        path = path or new_scratch_path(areas.sparkSession)
        labelled = areas.select(*aliased_columns(label=label), "geometry")
        validated = with_columns(labelled, geometry=_VALIDATED_GEOMETRY_SQL)
        cells = stage(
            _build_cell_rows(validated, tile_level, arcs_per_cell), path / "cells"
        )
        # Only subdivided tiles need an entry; the rest are grouped under a null key.
        tile_groups = cells.groupBy(
            *aliased_columns(_tile=f"if(_level > {tile_level}, _tile, NULL)"), "_level"
        )
        tiles = stage(
            tile_groups.agg(*aliased_columns(bytes="sum(bytes)")), path / "tiles"
        )
        tile_bytes, cell_bytes = tiles.selectExpr(
            "64 * count(*)", "coalesce(sum(bytes), 0)"
        ).first()
        metadata = {
            "tile_level": tile_level,
            "tiles": {
                "bytes": tile_bytes,
                "schema": tiles.select("_tile", "_level").schema.jsonValue(),
            },
            "cells": {
                "bytes": cell_bytes,
                "schema": cells.select("_cell", "_areas").schema.jsonValue(),
            },
        }
        (path / _METADATA_FILE).write_text(json.dumps(metadata))
        return cls.open(path, broadcast_limit_bytes)

    @classmethod
    def open(
        cls, path: SharedPath, broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES
    ) -> "AreaIndex | None":
        """Open an index built in ``path`` by any application, or return None if incomplete. Runs no Spark job."""
        if not (path / _METADATA_FILE).exists():
            return None
        metadata = json.loads((path / _METADATA_FILE).read_text())

        def read_table(name: str, key: str) -> _IndexTable:
            reader = path.spark.read.schema(
                StructType.fromJson(metadata[name]["schema"])
            )
            is_small = metadata[name]["bytes"] <= broadcast_limit_bytes
            return _IndexTable(reader.parquet(str(path / name)), key, is_small)

        return cls(
            metadata["tile_level"],
            read_table("tiles", "_tile"),
            read_table("cells", "_cell"),
            path,
        )

    def all_holding(
        self, points: DataFrame, lat: Sql, lon: Sql, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the sorted labels of all areas containing each point."""
        return self._look_up(points, lat, lon, output_col, _ALL_CONTAINING_AREAS_SQL)

    def first_holding(
        self, points: DataFrame, lat: Sql, lon: Sql, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the smallest label among areas containing each point, or null if none."""
        return self._look_up(points, lat, lon, output_col, _FIRST_CONTAINING_AREA_SQL)

    def _look_up(
        self, points: DataFrame, lat: Sql, lon: Sql, output_col: str, result_expr: Sql
    ) -> DataFrame:
        def get_cell_expr(level: Sql | int) -> Sql:
            return f"if({is_point(lat, lon)}, {Grid(level).cell_of(lat, wrap_longitude(lon))}, NULL)"

        probe_cols = aliased_columns(
            _cell=get_cell_expr(f"coalesce(_level, {self.tile_level})"),
            _lon=wrap_longitude(lon),
            _tan_lat=f"tan(radians({lat}))",
        )
        return (
            points.selectExpr("*", f"{get_cell_expr(self.tile_level)} AS _tile")
            .transform(self.tiles.add_to)
            .select("*", *probe_cols)
            .transform(self.cells.add_to)
            .selectExpr(
                *map(identifier, points.columns),
                f"{evaluate_once(result_expr)} AS {identifier(output_col)}",
            )
        )


def _build_cell_rows(
    areas: DataFrame, tile_level: int, arcs_per_cell: float
) -> DataFrame:
    """Split area boundaries into tiles, subdivide each tile into cells, and aggregate to one row per cell."""
    tile_grid = Grid(tile_level)
    cell_grid = Grid("level", "tile")
    arcs = with_arcs(border_edges(areas.repartition("label"))).select("label", "arc")
    # Within a tile, treat a flip as an arc that passes north of every cell and is unbounded to the east.
    flip_as_arc = struct(west="flip", east="360D", tan_west="NULL", tan_east="NULL")
    tile_arcs = _split_arcs_into_cells(arcs, tile_grid, ["label"]).selectExpr(
        "label", "strip", "row", f"coalesce(arc, {flip_as_arc}) AS arc"
    )
    tiled = as_tiles(tile_arcs, tile_level, arcs_per_cell)
    # Estimate the in-memory row size, which is what a broadcast holds; compressed files understate it.
    size_expr = (
        "sum(128 + octet_length(string(label)) + 8 * size(flips) + 48 * size(arcs))"
    )
    id_cols = aliased_columns(
        _tile=tile_grid.cell("tile.strip", "tile.row"),
        _level="level",
        _cell=cell_grid.cell("strip", "row"),
    )
    return (
        _split_arcs_into_cells(tiled, cell_grid, ["tile", "level", "label"])
        .groupBy("tile", "level", "strip", "row", "label")
        .agg(*aliased_columns(flips="collect_list(flip)", arcs="collect_list(arc)"))
        .groupBy("tile", "level", "strip", "row")
        .agg(
            *aliased_columns(
                _areas="sort_array(collect_list(struct(label, flips, arcs)))",
                bytes=size_expr,
            )
        )
        .select(*id_cols, "_areas", "bytes")
    )


def _split_arcs_into_cells(arcs: DataFrame, grid: Grid, keys: list[str]) -> DataFrame:
    """Return each cell's arcs and flips as rows of ``strip``, ``row`` and either an ``arc`` or a ``flip``.

    An arc's endpoint affects every cell south of the arc. Scanning the endpoints at one longitude from
    north to south, the count is odd between the first and second, the third and fourth, and so on, and
    those cells get a flip. All endpoints west of a strip are equivalent and treated as one longitude.
    """
    # Explode each arc into one row for the arc itself (null ``tip``) and one row per endpoint.
    exploded = (
        with_columns(grid.strips(arcs), tip="explode(array(NULL, arc.west, arc.east))")
        .filter(f"tip IS NULL OR {grid.line('tip')} <= strip")
        .transform(with_columns, flip=f"if({grid.line('tip')} < strip, -360D, tip)")
    )
    southward_window = (
        f"OVER (PARTITION BY {', '.join(keys)}, strip, flip ORDER BY lowest DESC)"
    )
    next_lowest = f"coalesce(lead(lowest) {southward_window}, {grid.first_row})"
    span_cols = aliased_columns(
        arc="if(flip IS NULL, arc, NULL)",
        bottom=f"if(flip IS NULL, lowest, {next_lowest})",
        top=f"if(flip IS NULL, highest, if(row_number() {southward_window} % 2 = 1, lowest - 1, NULL))",
    )
    return (
        exploded.select(*keys, "strip", "flip", *span_cols)
        .filter("bottom <= top")
        .selectExpr(
            *keys, "strip", "explode(sequence(bottom, top)) AS row", "arc", "flip"
        )
    )

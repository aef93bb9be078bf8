"""Grids of longitude and latitude, which turn spatial joins into equi-joins."""

from pyspark.sql import DataFrame

from tractmark.functions.basics import Sql, aliased_columns, struct, with_columns

FINEST_LEVEL = 14


def with_arcs(edges: DataFrame) -> DataFrame:
    """Add an ``arc`` struct with the endpoint longitudes, ``west`` and ``east``, and latitude tangents.

    An edge that crosses the antimeridian produces one row per side, with the far endpoint unwrapped
    past 180 degrees so that ``west <= east`` always holds.
    """
    tangents = {"tan_west": "tan(radians(a.lat))", "tan_east": "tan(radians(b.lat))"}
    regular_arc = struct(west="a.lon", east="b.lon", **tangents)
    unwrapped_east = struct(west="a.lon", east="b.lon + 360", **tangents)
    unwrapped_west = struct(west="a.lon - 360", east="b.lon", **tangents)
    arcs = f"if(a.lon <= b.lon, array({regular_arc}), array({unwrapped_east}, {unwrapped_west}))"
    return with_columns(edges, arc=f"explode({arcs})")


class Grid:
    """A grid of square cells, ``2 ** level`` per degree. A strip is a south-to-north column of cells.

    If ``tile`` is given, as a struct of the ``level``, ``strip`` and ``row`` of a cell in a coarser
    grid, the grid covers only that cell. Both arguments may vary from row to row.
    """

    def __init__(self, level: Sql | int, tile: Sql | None = None):
        self.level = level
        self.scale = f"shiftleft(1, {level})"
        if tile is None:
            self.first_strip, self.last_strip = (
                f"-180 * {self.scale}",
                f"180 * {self.scale} - 1",
            )
            self.first_row, self.last_row = f"-90 * {self.scale}", f"90 * {self.scale}"
        else:
            cells_per_side = f"shiftleft(1, {level} - {tile}.level)"
            self.first_strip = f"{tile}.strip * {cells_per_side}"
            self.first_row = f"{tile}.row * {cells_per_side}"
            self.last_strip = f"({tile}.strip + 1) * {cells_per_side} - 1"
            self.last_row = f"({tile}.row + 1) * {cells_per_side} - 1"

    def line(self, degrees: Sql) -> Sql:
        """Return the strip index of a longitude, or the row index of a latitude."""
        return f"floor(({degrees}) * {self.scale})"

    def cell(self, strip: Sql, row: Sql) -> Sql:
        """Return an integer cell ID that is unique across all levels up to ``FINEST_LEVEL``."""
        return f"shiftleft(shiftleft({strip}, 24) + {row}, 4) + {self.level}"

    def cell_of(self, lat: Sql, lon: Sql) -> Sql:
        return self.cell(self.line(lon), self.line(lat))

    def strips(self, arcs: DataFrame) -> DataFrame:
        """Explode each arc into every ``strip`` it intersects, with its ``lowest`` and ``highest`` grid row.

        Where the arc passes outside the grid, ``lowest`` exceeds ``highest``. An arc with null
        latitudes is treated as passing north of the grid.
        """
        start_strip = f"greatest({self.line('arc.west')}, {self.first_strip})"
        end_strip = f"least({self.line('arc.east')}, {self.last_strip})"
        south_row = self.line("degrees(atan(least(_tan_in, _tan_out))) - _margin")
        north_row = self.line("degrees(atan(greatest(_tan_in, _tan_out))) + _margin")
        bound_cols = aliased_columns(
            _enters=f"greatest(arc.west, strip / {self.scale})",
            _leaves=f"least(arc.east, (strip + 1) / {self.scale})",
            _tan_in=f"coalesce({_tan_latitude_at_meridian('_enters')}, arc.tan_west)",
            _tan_out=f"coalesce({_tan_latitude_at_meridian('_leaves')}, arc.tan_east)",
            # Pad enough to cover the arc's poleward bulge within the strip and any rounding error.
            _margin="degrees(pow(radians(_leaves - _enters), 2) / 8) + 1e-9",
            lowest=f"greatest(least({south_row}, {self.last_row} + 1), {self.first_row})",
            highest=f"least({north_row}, {self.last_row})",
        )
        return (
            with_columns(arcs, strip=f"explode(sequence({start_strip}, {end_strip}))")
            .select("*", *bound_cols)
            .select(*arcs.columns, "strip", "lowest", "highest")
        )

    def cells(self, arcs: DataFrame) -> DataFrame:
        """Explode each arc into the cells it intersects, identified by ``strip`` and ``row``."""
        strips_in_grid = self.strips(arcs).filter("lowest <= highest")
        return with_columns(
            strips_in_grid, row="explode(sequence(lowest, highest))"
        ).drop("lowest", "highest")


def as_tiles(cells: DataFrame, tile_level: int, rows_per_cell: float) -> DataFrame:
    """Replace ``strip`` and ``row`` with a ``tile`` struct, and add the tile's subdivision ``level``.

    ``Grid("level", "tile")`` then has about ``rows_per_cell`` rows per cell, regardless of tile density.
    """
    tile = struct(level=str(tile_level), strip="strip", row="row")
    extra_levels = (
        f"int(rint(log(4, count(*) OVER (PARTITION BY tile) / {rows_per_cell}D)))"
    )
    level = f"least({tile_level} + greatest({extra_levels}, 0), {FINEST_LEVEL})"
    return with_columns(
        with_columns(cells, tile=tile).drop("strip", "row"), level=level
    )


def _tan_latitude_at_meridian(lon: Sql) -> Sql:
    """Return the tangent of the latitude where ``arc`` crosses ``lon``, or null if it runs along a meridian."""
    west_term = f"arc.tan_west * sin(radians(arc.east - {lon}))"
    east_term = f"arc.tan_east * sin(radians({lon} - arc.west))"
    return f"try_divide({west_term} + {east_term}, sin(radians(arc.east - arc.west)))"

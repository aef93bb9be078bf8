"""Read folders of polygon shapefiles. Each shapefile, or each chunk of a large one, is decoded in one task."""

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import MapType

from tractmark.functions.basics import is_one_of, aliased_columns, with_columns
from tractmark.functions.geometry import vertices
from tractmark.functions.geometry_arrays import geometry_array
from tractmark.functions.text import blank_to_null
from tractmark.schemas import GEOMETRY_TYPE, INT, STRING, build_schema
from tractmark.sources.crs import crs_from_wkt
from tractmark.sources.scratch import stage
from tractmark.sources.shapefile_pieces import (
    HEADER_BYTES,
    split_into_chunks,
    find_large_shapefiles,
)

_REQUIRED_EXTENSIONS = ("shp", "dbf", "prj")
_DECODED_EXTENSIONS = (*_REQUIRED_EXTENSIONS, "cpg")
_ALL_EXTENSIONS = (*_DECODED_EXTENSIONS, "shx")

# File code and shape types from the shapefile specification. PolygonZ and PolygonM records
# start with the same layout as a plain Polygon.
_SHP_FILE_CODE = 9994
_NULL_SHAPE, _POLYGON_SHAPES = 0, (5, 15, 25)

_BATCH_BYTES = 8 * 2**20

_RECORD_SCHEMA = build_schema(
    stem=STRING,
    problem=STRING,
    record_no=INT,
    crs=STRING,
    attributes=MapType(STRING, STRING),
    n_holes=INT,
    geometry=GEOMETRY_TYPE,
)


def read_layer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files under ``folder`` into ``file_path`` and ``file_bytes`` columns."""
    files_df = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr("path AS file_path", "content AS file_bytes")


def decode_shapefiles(files_df: DataFrame, piece_bytes: int = 4 * 2**20) -> DataFrame:
    """Return one row per record of each valid shapefile, and one ``problem`` row per invalid shapefile.

    A shapefile with a .shx index is decoded in parallel chunks of about ``piece_bytes``. If any chunk
    fails, the whole shapefile is decoded again unsplit, so the index never affects the result.
    """
    extension = "substring_index(file_path, '.', -1)"
    stem = f"left(file_path, length(file_path) - length({extension}) - 1)"
    files_df = files_df.select(
        *aliased_columns(stem=stem, records_before="0", ending=f"lower({extension})"),
        "file_bytes",
    )
    files_df = files_df.where(is_one_of("ending", _ALL_EXTENSIONS))
    large_df = find_large_shapefiles(files_df, piece_bytes)
    if large_df.isEmpty():
        return _decode_files(files_df)
    decoded_df = stage(
        _decode_files(split_into_chunks(files_df, large_df, piece_bytes))
    )
    valid_stems_df = stage(
        decoded_df.groupBy("stem")
        .agg(*aliased_columns(n="count(problem)"))
        .where("n = 0")
    )
    return decoded_df.join(valid_stems_df, "stem", "semi").unionByName(
        _decode_files(files_df.join(valid_stems_df, "stem", "anti"))
    )


def get_valid_polygons(decoded_df: DataFrame) -> DataFrame:
    """Return the valid records from :func:`decode_shapefiles`, with the NAME attribute as a column."""
    name = blank_to_null("try_element_at(attributes, 'NAME')")
    return with_columns(decoded_df.where("problem IS NULL"), name=name).drop("problem")


def rejected_sets(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.where("problem IS NOT NULL").selectExpr(
        "stem", "problem AS reason"
    )


def summarize_polygons(polygons_df: DataFrame) -> DataFrame:
    """Summarize each record's geometry as polygon, hole and vertex counts and a latitude range."""
    metrics = aliased_columns(
        n_polygons="size(flatten(geometry)) - n_holes",
        n_holes="n_holes",
        n_vertices=f"size({vertices('geometry')})",
        min_lat=f"array_min({vertices('geometry')}.lat)",
        max_lat=f"array_max({vertices('geometry')}.lat)",
    )
    return polygons_df.select("stem", "record_no", "name", "crs", *metrics)


def _decode_files(files_df: DataFrame) -> DataFrame:
    content_exprs = {
        ext: f"max(file_bytes) FILTER (WHERE ending = '{ext}')"
        for ext in _DECODED_EXTENSIONS
    }
    has_duplicates = " OR ".join(
        f"count_if(ending = '{ext}') > 1" for ext in _ALL_EXTENSIONS
    )
    shapefiles_df = files_df.groupBy("stem", "records_before").agg(
        *aliased_columns(has_repeats=has_duplicates, **content_exprs)
    )
    return shapefiles_df.mapInArrow(_decode_batches, _RECORD_SCHEMA)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for shapefile in (row.as_py() for row in batch.to_struct_array()):
            try:
                rows += [
                    {"stem": shapefile["stem"], **row}
                    for row in _decode_shapefile(shapefile)
                ]
            except (ValueError, struct.error) as error:
                rows.append({"stem": shapefile["stem"], "problem": str(error)})
            buffered_bytes += sum(
                len(shapefile[ext] or b"") for ext in _DECODED_EXTENSIONS
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield _to_record_batch(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield _to_record_batch(rows)


def _to_record_batch(rows: list[dict]) -> pa.RecordBatch:
    """Convert rows to an Arrow batch, copying ring coordinates directly from their NumPy arrays."""
    schema = to_arrow_schema(_RECORD_SCHEMA)
    shapes = [row.pop("geometry", None) for row in rows]
    polygons = [polygon for shape in shapes for polygon in shape or ()]
    rings = [ring for polygon in polygons for ring in polygon]
    sizes = (
        [len(ring) for ring in rings],
        [len(polygon) for polygon in polygons],
        [len(s or ()) for s in shapes],
    )
    geometry = geometry_array(
        np.vstack([np.empty((0, 2)), *rings]), *sizes, [s is None for s in shapes]
    )
    return pa.RecordBatch.from_pylist(rows, schema).set_column(
        len(schema) - 1, "geometry", geometry
    )


def _decode_shapefile(shapefile: dict) -> list[dict]:
    if missing := [ext for ext in _REQUIRED_EXTENSIONS if shapefile[ext] is None]:
        raise ValueError(f"no {' or '.join(missing)} file")
    if shapefile["has_repeats"]:
        raise ValueError("an ending occurs twice")
    crs = crs_from_wkt(shapefile["prj"].decode(errors="replace"))
    if crs is None:
        raise ValueError("coordinates are not unprojected WGS84 or NAD83")
    shapes = list(_parse_shapes(shapefile["shp"]))
    dbf_rows = _parse_dbf_rows(shapefile["dbf"], _parse_cpg_encoding(shapefile["cpg"]))
    if len(shapes) != len(dbf_rows):
        raise ValueError(f"shp has {len(shapes)} records but dbf has {len(dbf_rows)}")
    return [
        {
            "record_no": record_no,
            "crs": crs,
            "attributes": attributes,
            **_group_rings_into_polygons(rings),
        }
        for record_no, (rings, attributes) in enumerate(
            zip(shapes, dbf_rows), shapefile["records_before"] + 1
        )
    ]


def _parse_shapes(shp: bytes) -> Iterator[list[np.ndarray]]:
    """Yield the rings of each .shp record as arrays of (lon, lat)."""
    if len(shp) < HEADER_BYTES or len(shp) < (
        file_length := 2 * int.from_bytes(shp[24:28], "big")
    ):
        raise ValueError("shp is cut short")
    if int.from_bytes(shp[:4], "big") != _SHP_FILE_CODE:
        raise ValueError("shp is no shapefile")
    offset = HEADER_BYTES
    while offset < file_length:
        size = 2 * struct.unpack_from(">I", shp, offset + 4)[0]
        content = shp[offset + 8 : offset + 8 + size]
        offset = offset + 8 + size
        (shape_type,) = struct.unpack_from("<I", content)
        if offset > file_length or shape_type not in (_NULL_SHAPE, *_POLYGON_SHAPES):
            raise ValueError("shp holds a record that is no whole polygon")
        n_rings, n_vertices = (
            (0, 0)
            if shape_type == _NULL_SHAPE
            else struct.unpack("<II", content[36:44])
        )
        if not n_vertices:
            yield []
            continue
        ring_starts = np.frombuffer(content, "<u4", n_rings, 44)
        points = np.frombuffer(
            content, "<f8", 2 * n_vertices, 44 + 4 * n_rings
        ).reshape(-1, 2)
        yield [ring for ring in np.split(points, ring_starts[1:]) if len(ring)]


def _parse_cpg_encoding(cpg: bytes | None) -> str:
    name = (cpg or b"").decode("utf-8-sig", errors="replace").strip() or "ISO-8859-1"
    # GIS tools also write "88591" for ISO-8859-1, and code pages as "ANSI 1252", "OEM 437" or "65001".
    codec = re.sub(r"(?i)^(?:ISO[ _-]?)?8859[ _-]?(\d+)$", r"ISO-8859-\1", name)
    codec = re.sub(r"(?i)^(?:(?:ANSI|OEM|CP|WINDOWS)[ _-]?)?(\d+)$", r"cp\1", codec)
    try:
        # Unlike codecs.lookup, this also rejects codecs that are not text encodings.
        "".encode(codec)
        return codec
    except LookupError:
        raise ValueError(f"cpg names the unknown encoding {name!r}") from None


def _parse_dbf_rows(dbf: bytes, encoding: str) -> list[dict[str, str]]:
    n_records, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
    if len(dbf) < header_size + n_records * record_size:
        raise ValueError("dbf is cut short")
    field_spans, field_offset = {}, 1
    for descriptor_offset in range(32, header_size - 32, 32):
        name, width = struct.unpack_from("11s5xB", dbf, descriptor_offset)
        if name.startswith(b"\r"):
            break
        field_spans[name.split(b"\0")[0].decode(encoding).upper()] = (
            field_offset,
            field_offset + width,
        )
        field_offset += width
    if field_offset > record_size:
        raise ValueError("dbf has fields that are wider than its records")
    return [
        {
            name: dbf[offset + start : offset + end].decode(encoding).strip(" \0")
            for name, (start, end) in field_spans.items()
        }
        for offset in range(
            header_size, header_size + n_records * record_size, record_size
        )
    ]


def _group_rings_into_polygons(rings: list[np.ndarray]) -> dict:
    """Assign each hole (counterclockwise) to the smallest exterior ring (clockwise) that contains it.

    A hole outside every exterior ring becomes its own polygon, so that no vertices are dropped.
    """
    areas = [_signed_area(ring) for ring in rings]
    exterior_indices = [i for i, area in enumerate(areas) if area >= 0]
    polygons = {i: [rings[i]] for i in exterior_indices}
    for hole_index in (i for i, area in enumerate(areas) if area < 0):
        # A hole may touch its exterior ring at a vertex, so test the midpoint of an edge.
        midpoint = (
            rings[hole_index][0]
            + _wrapped_offsets(rings[hole_index][1], rings[hole_index][0]) / 2
        )
        containing_indices = (
            i for i in exterior_indices if _ring_contains(rings[i], midpoint)
        )
        parent_index = min(
            containing_indices, key=areas.__getitem__, default=hole_index
        )
        polygons.setdefault(parent_index, []).append(rings[hole_index])
    return {
        "n_holes": len(rings) - len(exterior_indices),
        "geometry": list(polygons.values()),
    }


def _wrapped_offsets(points: np.ndarray, origin: np.ndarray) -> np.ndarray:
    """Return offsets from ``origin`` in degrees, wrapped to [-180, 180) to handle antimeridian crossings."""
    return (points - origin + 180) % 360 - 180


def _signed_area(ring: np.ndarray) -> float:
    x, y = _wrapped_offsets(ring, ring[0]).T
    return (x[1:] @ y[:-1] - x[:-1] @ y[1:]) / 2


def _ring_contains(ring: np.ndarray, point: np.ndarray) -> bool:
    bearings = np.unwrap(
        np.arctan2(
            *(_wrapped_offsets(ring, ring[0]) - _wrapped_offsets(point, ring[0])).T
        )
    )
    return abs(bearings[-1] - bearings[0]) > np.pi

"""Builders for small shapefile sets used in tests."""

import struct

import numpy as np

from tests.builders import make_box

WGS84 = 'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]]]'
NAD83 = 'GEOGCS["NAD83",DATUM["North_American_Datum_1983",TOWGS84[0,0,0]]]'


def build_shp(shapes: list[list]) -> bytes:
    records = b""
    for record_number, rings in enumerate(shapes, start=1):
        content = struct.pack("<I", 0)
        if rings:
            points = np.concatenate(rings)
            ring_offsets = np.cumsum([0, *map(len, rings[:-1])])
            content = struct.pack("<I32xII", 5, len(rings), len(points))
            content += (
                ring_offsets.astype("<u4").tobytes() + points.astype("<f8").tobytes()
            )
        records += struct.pack(">II", record_number, len(content) // 2) + content
    header = struct.pack(">I20xI", 9994, 50 + len(records) // 2) + struct.pack(
        "<II64x", 1000, 5
    )
    return header + records


def build_shx(shp_bytes: bytes) -> bytes:
    entries, offset = [], 100
    while offset < len(shp_bytes):
        (length_words,) = struct.unpack_from(">I", shp_bytes, offset + 4)
        entries.append(struct.pack(">II", offset // 2, length_words))
        offset += 8 + 2 * length_words
    return shp_bytes[:100] + b"".join(entries)


def build_dbf(
    names: list[str], encoding: str = "latin-1", field: bytes = b"NAME"
) -> bytes:
    header = struct.pack("<B3xIHH20x", 3, len(names), 97, 23)
    descriptors = b"".join(
        struct.pack("11sc4xB15x", n, b"C", w) for n, w in ((b"CODE", 2), (field, 20))
    )
    return (
        header
        + descriptors
        + b"\r"
        + b"".join(b" 07" + n.encode(encoding).ljust(20) for n in names)
    )


def build_shapefile_set(
    stem: str, **overrides: bytes | None
) -> list[tuple[str, bytes]]:
    files = {
        "shp": build_shp([[make_box(0, 0, 3, 3)[::-1]]]),
        "dbf": build_dbf(["Peña"]),
        "prj": WGS84.encode(),
        **overrides,
    }
    return [
        (f"{stem}.{extension}", content)
        for extension, content in files.items()
        if content is not None
    ]

import json
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow.fs import FileSystem

from tests.builders import frame, collect_sorted_rows
from tractmark.jobs.analytic_tables import exchange_geoparquet
from tractmark.sources import geoparquet
from tractmark.sources.crs import CrsError
from tractmark.sources.errors import InputError
from tractmark.sources.geoparquet import read_geoparquet, write_geoparquet
from tractmark.sources.store import TableStore
from tractmark.sources.wkb_tables import decode_points, compute_point_extent

CRS84 = {"id": {"authority": "OGC", "code": "CRS84"}}
NAD83 = {"type": "GeographicCRS", "datum": {"name": "North American Datum 1983"}}
MERCATOR = {
    "type": "ProjectedCRS",
    "base_crs": {"id": {"authority": "EPSG", "code": 4326}},
}
TOKYO = {"type": "GeographicCRS", "datum": {"name": "Tokyo"}}


def write_external_geoparquet(path: Path, **column_metadata) -> str:
    geo_metadata = {
        "version": "1.0.0",
        "primary_column": "geom",
        "columns": {"geom": {"encoding": "WKB", **column_metadata}},
    }
    table = pa.table({"geom": [struct.pack(">BIdd", 0, 1, -122.5, 47.25), None]})
    pq.write_table(
        table.replace_schema_metadata({"geo": json.dumps(geo_metadata)}), path
    )
    return str(path)


def test_export_writes_geo_metadata_and_preserves_all_points(
    spark, small_dir, tmp_path
):
    store = TableStore(spark, str(tmp_path / "with space"))
    summary_df = exchange_geoparquet(spark, small_dir, str(store.root))
    expected_rows = []
    for name, n_columns in {
        "best_available": 2,
        "centroid": 1,
        "comparison": 2,
    }.items():
        columns = ["geometry", "geometry_true"][:n_columns]
        (folder,) = store.paths(f"{name}_geoparquet")
        assert pq.read_table(folder).column_names == store.read(name).columns
        for file in Path(folder).glob("*.parquet"):
            geo_metadata = json.loads(pq.read_metadata(file).metadata[b"geo"])
            assert (geo_metadata["primary_column"], list(geo_metadata["columns"])) == (
                "geometry",
                columns,
            )
        for column in columns:
            bbox_exprs = [
                f"{agg}({column}.{axis})"
                for agg in ("min", "max")
                for axis in ("lon", "lat")
            ]
            (stats,) = collect_sorted_rows(
                store.read(name), "count(*)", f"count({column})", *bbox_exprs
            )
            expected_rows.append((name, column, column == "geometry", "WKB", *stats))
    assert collect_sorted_rows(summary_df) == expected_rows


def test_overwrite_with_empty_table_writes_valid_geoparquet(spark, store):
    points_df = frame(
        spark, [(1, (1.5, 2.5))], "id long, spot struct<lon: double, lat: double>"
    )
    write_geoparquet(store, "spots", points_df, ["spot"])
    table = read_geoparquet(
        spark, write_geoparquet(store, "spots", points_df.filter("id < 0"), ["spot"])
    )
    assert collect_sorted_rows(compute_point_extent(table.rows, "spot")) == [
        (0, 0, None, None, None, None)
    ]
    assert store.read("spots").isEmpty()


@pytest.mark.parametrize("column", [{}, {"crs": NAD83}, {"crs": CRS84}])
def test_reads_external_files_using_footer_metadata(spark, tmp_path, column):
    table = read_geoparquet(
        spark, write_external_geoparquet(tmp_path / "a.parquet", **column)
    )
    points_df = decode_points(table.rows, [table.primary_column])
    assert collect_sorted_rows(points_df, "geom_point.*") == [
        (-122.5, 47.25),
        (None, None),
    ]


@pytest.mark.parametrize("crs", [MERCATOR, TOKYO, None])
def test_rejects_unsupported_or_unknown_crs(spark, tmp_path, crs):
    with pytest.raises(CrsError):
        read_geoparquet(
            spark, write_external_geoparquet(tmp_path / "a.parquet", crs=crs)
        )


def test_rejects_folder_if_any_file_lacks_geo_metadata(spark, tmp_path):
    write_external_geoparquet(tmp_path / "a.parquet")
    pq.write_table(pa.table({"geom": [b""]}), tmp_path / "b.parquet")
    with pytest.raises(InputError):
        read_geoparquet(spark, str(tmp_path))


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """Return a ViewFS URI for ``tmp_path`` that Hadoop can open but PyArrow cannot."""
    mount_table = f"mount{abs(hash(tmp_path))}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    with pytest.raises((OSError, pa.ArrowInvalid)):
        FileSystem.from_uri(f"viewfs://{mount_table}/data")
    return f"viewfs://{mount_table}/data"


def test_round_trip_on_hadoop_only_filesystem(spark, tmp_path, mounted, monkeypatch):
    monkeypatch.setattr(geoparquet, "_FILE_BYTES", 1_000)
    points_df = spark.range(0, 50_000, 1, 2).selectExpr(
        "id", "named_struct('lon', id / 1e3, 'lat', -1D) AS spot"
    )
    store = TableStore(spark, f"{mounted}/with space")
    table = read_geoparquet(
        spark, write_geoparquet(store, "spots", points_df, ["spot"])
    )
    assert collect_sorted_rows(
        decode_points(table.rows, ["spot"]), "id", "spot_point"
    ) == collect_sorted_rows(points_df)
    files = list((tmp_path / "with space/spots/v000001").glob("*.parquet"))
    assert len(files) == 6 and all(
        b"geo" in pq.read_metadata(file).metadata for file in files
    )


def test_validates_every_footer_on_hadoop_only_filesystem(spark, tmp_path, mounted):
    write_external_geoparquet(tmp_path / "a.parquet", crs=MERCATOR)
    with pytest.raises(CrsError):
        read_geoparquet(spark, mounted)
    (tmp_path / "b.parquet").write_bytes(b"no")
    with pytest.raises(InputError, match="valid GeoParquet"):
        read_geoparquet(spark, mounted)

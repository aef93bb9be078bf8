import numpy as np
import pytest

from tests import sphere
from tests.builders import (
    make_box,
    collect_as_dict,
    configured,
    frame,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.shapefile_sets import (
    NAD83,
    WGS84,
    build_dbf,
    build_shapefile_set,
    build_shp,
    build_shx,
)
from tractmark.jobs import audits, ingest
from tractmark.sources import shapefiles
from tractmark.sources.boundary_layers import load_layer
from tractmark.sources.crs import crs_from_wkt

WEST = make_box(0, 0, 3, 3)[::-1]
EAST = make_box(179, 1, -179, 4)[::-1]
WEST_HOLE = make_box(1, 1, 2, 2)
EAST_HOLE = make_box(179.5, 2, -179.5, 3)


def test_reads_valid_shapefiles_from_directory(spark, tmp_path):
    multipart_shp = build_shp([[WEST, EAST, WEST_HOLE, EAST_HOLE], []])
    files = [
        *build_shapefile_set(
            "a.v2 new", shp=None, SHP=multipart_shp, dbf=build_dbf([" Two parts ", ""])
        ),
        *build_shapefile_set(
            "b", prj=NAD83.encode(), cpg=b"UTF-8\n", dbf=build_dbf(["Ñu"], "utf-8")
        ),
        *build_shapefile_set("c"),
        *build_shapefile_set("d", dbf=build_dbf(["x"], field=b"TITLE")),
    ]
    for name, content in files:
        (tmp_path / name).write_bytes(content)
    decoded_df = shapefiles.decode_shapefiles(
        shapefiles.read_layer_files(spark, str(tmp_path))
    )
    polygons_df = shapefiles.get_valid_polygons(decoded_df)
    assert [
        row[1:]
        for row in collect_sorted_rows(shapefiles.summarize_polygons(polygons_df))
    ] == [
        (1, "Two parts", "WGS84", 2, 2, 20, 0, 4),
        (2, None, "WGS84", 0, 0, 0, None, None),
        (1, "Ñu", "NAD83", 1, 0, 5, 0, 3),
        (1, "Peña", "WGS84", 1, 0, 5, 0, 3),
        (1, None, "WGS84", 1, 0, 5, 0, 3),
    ]
    multipart_row = polygons_df.where("name = 'Two parts'").first()
    assert multipart_row.geometry == [[WEST, WEST_HOLE], [EAST, EAST_HOLE]]
    assert multipart_row.attributes == {"CODE": "07", "NAME": "Two parts"}


def test_recognizes_code_page_aliases_from_gis_tools(spark):
    codecs_by_alias = {
        "88591": "latin-1",
        "65001": "utf-8",
        "ANSI 1252": "cp1252",
        "OEM 437": "cp437",
    }
    file_sets = [
        build_shapefile_set(alias, cpg=alias.encode(), dbf=build_dbf(["Peña"], codec))
        for alias, codec in codecs_by_alias.items()
    ]
    decoded_df = shapefiles.decode_shapefiles(
        frame(spark, sum(file_sets, []), "layer_files")
    )
    assert collect_as_dict(
        shapefiles.get_valid_polygons(decoded_df), "stem", "name"
    ) == dict.fromkeys(codecs_by_alias, "Peña")


def test_rejects_entire_invalid_shapefile_without_affecting_others(spark):
    # These shapefiles are deliberately corrupted for this test.
    invalid_cases = {
        "no prj file": {"prj": None},
        "an ending occurs twice": {"DBF": build_dbf(["x"])},
        "coordinates are not": {"prj": f'PROJCS["Grid",{WGS84}]'.encode()},
        "shp is cut short": {"shp": build_shp([[WEST]])[:-8]},
        "dbf is cut short": {"dbf": build_dbf(["x"])[:-3]},
        "shp has 1 records": {"dbf": build_dbf(["x", "y"])},
        "shp is no shapefile": {"shp": bytes(200)},
        "cpg names the unknown": {"cpg": b"runes"},
        "cpg names the unknown encoding 'hex'": {"cpg": b"hex"},
    }
    files = [
        file
        for stem, overrides in invalid_cases.items()
        for file in build_shapefile_set(stem, **overrides)
    ]
    decoded_df = shapefiles.decode_shapefiles(
        frame(spark, files + build_shapefile_set("good"), "layer_files")
    )
    reasons = collect_as_dict(shapefiles.rejected_sets(decoded_df), "stem", "reason")
    assert {stem: reason[: len(stem)] for stem, reason in reasons.items()} == {
        s: s for s in invalid_cases
    }
    assert collect_sorted_rows(shapefiles.get_valid_polygons(decoded_df), "stem") == [
        ("good",)
    ]


@pytest.mark.parametrize(
    "text",
    ["", 'GEOGCS["GCS_North_American_1927",DATUM["D_North_American_1927"]]', "WGS84"],
)
def test_unsupported_crs_returns_none(text):
    assert crs_from_wkt(text) is None


def test_ingested_layers_reconcile_with_source_bytes(
    spark, data_dir, expected, output_dir, store
):
    summary = ingest.ingest_shapefile_layers(spark, data_dir, output_dir).toPandas()
    files = {
        row["file_path"]: row["file_bytes"]
        for row in expected.table("layer_files").to_pylist()
    }
    shp_files = {
        path[:-4]: data for path, data in files.items() if path.lower().endswith(".shp")
    }
    rejected = collect_as_dict(store.read("rejected_sets"), "stem", "reason")
    assert sorted([*summary["stem"].unique(), *rejected]) == sorted(
        {path[:-4] for path in files}
    )
    assert len(rejected) < summary["stem"].nunique()

    content_sizes = summary.eval(
        "40 * (n_vertices > 0) + 4 * (n_polygons + n_holes) + 16 * n_vertices"
    )
    for stem, size in (content_sizes + 12).groupby(summary["stem"]).sum().items():
        assert len(shp_files[stem]) == 100 + size
    for row in store.read("filed_areas").collect():
        for ring in (ring for polygon in row.geometry for ring in polygon):
            assert np.array(ring, "<f8").tobytes() in shp_files[row.stem]


def test_filed_area_impact_matches_brute_force(
    spark, data_dir, expected, output_dir, store
):
    ingest.ingest_shapefile_layers(spark, data_dir, output_dir)
    points = expected.frame("true_points").query("abs(lat) <= 90 and abs(lon) <= 180")
    tribal_ids = expected.frame("location_areas").query("layer == 'tribal'")[
        "location_id"
    ]
    unit_vectors = sphere.to_unit_vectors(points[["lon", "lat"]].to_numpy())
    is_nontribal = ~points["location_id"].isin(tribal_ids)
    containment_masks = {
        (area.stem, area.record_no): sphere.contains_points(area.geometry, unit_vectors)
        for area in store.read("filed_areas").collect()
    }
    assert collect_sorted_rows(
        audits.filed_area_impact(spark, data_dir).drop("name", "problem")
    ) == sorted(
        (*key, is_inside.sum(), (is_inside & is_nontribal).sum())
        for key, is_inside in containment_masks.items()
    )


def test_load_layer_prunes_partitions_by_state(spark, small_dir, output_dir, store):
    for _ in range(2):
        ingest.publish_boundary_layers(spark, small_dir, output_dir)
    assert load_layer(store, "tract_2020").count() == 3
    tracts_df = load_layer(store, "tract_2020", ["72"])
    assert collect_sorted_rows(tracts_df, "geoid", "state_fips") == [
        ("72001000100", "72")
    ]
    assert (
        "state_fips"
        in get_physical_plan(tracts_df).split("PartitionFilters: [")[1].split("]")[0]
    )


def build_large_shapefile_set(
    stem: str, **overrides: bytes | None
) -> list[tuple[str, bytes]]:
    shp_bytes = build_shp(
        [
            [WEST, WEST_HOLE, make_box(i / 9, 5, 80, 6)[::-1]][: i % 4]
            for i in range(300)
        ]
    )
    names = [f"Ñ{i}" for i in range(300)]
    files = {
        "shp": shp_bytes,
        "shx": build_shx(shp_bytes),
        "dbf": build_dbf(names, "utf-8"),
        "cpg": b"UTF-8",
    }
    return build_shapefile_set(stem, **files | overrides)


def test_chunked_decoding_uses_multiple_tasks_and_matches_unchunked(spark):
    files_df = frame(
        spark,
        build_large_shapefile_set("large") + build_shapefile_set("small"),
        "layer_files",
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        chunked_df = shapefiles.decode_shapefiles(files_df, piece_bytes=4_000)
    decoded_df = spark.read.parquet(*chunked_df.inputFiles(), mergeSchema=True).where(
        "record_no > 0"
    )
    assert decoded_df.select("_metadata.file_path").distinct().count() > 3
    sort_cols = ["stem", "record_no"]
    assert (
        chunked_df.orderBy(sort_cols).collect()
        == shapefiles.decode_shapefiles(files_df).orderBy(sort_cols).collect()
    )
    assert chunked_df.count() == 301


def test_corrupt_index_is_ignored_and_corrupt_chunk_rejects_entire_shapefile(spark):
    # The corruption below is synthetic.
    shp_bytes, shx_bytes, dbf_bytes = (
        dict(build_large_shapefile_set("x"))[f"x.{extension}"]
        for extension in ("shp", "shx", "dbf")
    )
    corrupt_indexes = {
        "shifted": shx_bytes[:100] + shx_bytes[108:],
        "short": shx_bytes[:900],
        "noise": shx_bytes[::-1],
        "empty": b"",
    }
    files = [
        file
        for stem, content in corrupt_indexes.items()
        for file in build_large_shapefile_set(stem, shx=content)
    ]
    files += build_large_shapefile_set(
        "cut shp", shp=shp_bytes[:-9]
    ) + build_large_shapefile_set("cut dbf", dbf=dbf_bytes[:-9])
    files += build_large_shapefile_set("no prj", prj=None)
    files += build_large_shapefile_set(
        "few names", dbf=build_dbf(["a"] * 100)
    ) + build_large_shapefile_set("twice", SHP=shp_bytes)
    chunked_rows, unchunked_rows = (
        shapefiles.decode_shapefiles(frame(spark, files, "layer_files"), chunk_bytes)
        .orderBy("stem", "record_no")
        .collect()
        for chunk_bytes in (4_000, 10**9)
    )
    assert (
        chunked_rows == unchunked_rows
        and {row.stem for row in unchunked_rows if not row.problem}
        == corrupt_indexes.keys()
    )

"""Test jobs on an input directory that contains CSV files and shapefiles instead of Parquet."""

import csv

import pyarrow.parquet as pq
import pytest

from tests.builders import make_arrow_table, make_box, collect_sorted_rows
from tests.shapefile_sets import build_shapefile_set, build_shp
from tests.small_study import RUCA_CODES_BY_TRACT, DELIVERY_LINES, small_study_tables
from tractmark.jobs import analytic_tables, audits, streams
from tractmark.schemas import INPUT_SCHEMAS, LOCATIONS_SCHEMA
from tractmark.sources.errors import InputError
from tractmark.sources.inputs import RAW_SOURCES, InputFolder
from tractmark.sources.ruca import extract_tract_populations


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("raw")
    tables = small_study_tables()
    for name in ("census_areas", "tribal_areas"):
        pq.write_table(
            make_arrow_table(tables[name], INPUT_SCHEMAS[name]),
            input_dir / f"{name}.parquet",
        )
    ruca_rows = [
        ("Elton, East", code, "2", tract) for tract, code in RUCA_CODES_BY_TRACT.items()
    ]
    header = [
        "County",
        "Primary RUCA Code 2010",
        "Secondary RUCA Code",
        "State-County-Tract FIPS Code",
    ]
    location_rows = [
        [name.upper() for name in LOCATIONS_SCHEMA.names],
        *tables["locations"],
    ]
    for name, rows in {
        "locations.csv": [["extra", *reversed(row)] for row in location_rows],
        "ruca_sheet.csv": [
            ["A title"],
            [],
            header,
            *ruca_rows,
            ("Listed again", "7", "7", "53001000001"),
        ],
    }.items():
        with open(input_dir / name, "w", newline="") as file:
            csv.writer(file).writerows(rows)
    layer_files = build_shapefile_set(
        "shapefiles/2024/new", shp=build_shp([[make_box(11.1, 0, 11.6, 1)[::-1]]])
    )
    layer_files += build_shapefile_set(
        "shapefiles/metres", shp=build_shp([[make_box(5e5, 4e6, 6e5, 5e6)[::-1]]])
    )
    for name, content in [
        *layer_files,
        ("deliveries/a.csv", "\n".join(DELIVERY_LINES).encode()),
    ]:
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(content)
    return str(input_dir)


def test_raw_sources_match_declared_schemas(spark, raw_dir):
    InputFolder(spark, raw_dir).check(*RAW_SOURCES)


@pytest.mark.parametrize("table", ["locations", "ruca_sheet"])
def test_rejects_csv_missing_required_column(spark, tmp_path, table):
    (tmp_path / f"{table}.csv").write_text("location_id,tract_fips\n1,53001000001\n")
    with pytest.raises(InputError, match="has no"):
        InputFolder(spark, str(tmp_path)).read(table)


def test_extract_tract_populations_raises_without_population_column(spark, raw_dir):
    with pytest.raises(InputError, match="no column of tract populations"):
        extract_tract_populations(InputFolder(spark, raw_dir).read("ruca_sheet"))


def test_location_classes_match_between_csv_and_parquet(spark, raw_dir, small_dir):
    csv_df, parquet_df = (
        analytic_tables.classify_locations(spark, input_dir)
        for input_dir in (raw_dir, small_dir)
    )
    assert collect_sorted_rows(csv_df) == collect_sorted_rows(parquet_df)


def test_newly_tribal_count_excludes_already_tribal_locations(spark, raw_dir):
    impact_df = audits.filed_area_impact(spark, raw_dir)
    assert collect_sorted_rows(
        impact_df, "name", "n_locations", "n_newly_tribal", "problem"
    ) == [
        ("Peña", 2, 1, None),
        ("Peña", None, None, "is not in degrees of longitude and latitude"),
    ]


def test_streams_delivery_files(spark, raw_dir):
    enriched_df = streams.stream_location_enrichment(spark, raw_dir)
    assert collect_sorted_rows(enriched_df, "location_id", "loc_class") == [
        (2, "tribal"),
        (13, "urban nontribal"),
    ]

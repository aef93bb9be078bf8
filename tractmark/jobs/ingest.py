"""Jobs that ingest locations, building footprints, boundaries and lookups from their source formats."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tractmark.plans import updates
from tractmark.plans.locations import convert_footprints_to_locations
from tractmark.plans.study import Study
from tractmark.schemas import LOCATIONS_SCHEMA
from tractmark.sources import boundary_layers, footprints, location_csv, shapefiles
from tractmark.sources.csv_dialect import Dialect
from tractmark.sources.csv_files import RECORD_KEY, fail_on_malformed_records
from tractmark.sources.inputs import InputFolder
from tractmark.sources.ruca import build_ruca_lookup
from tractmark.sources.scratch import stage
from tractmark.sources.store import TableStore


def load_address_file(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    name: str = "locations.csv",
    strict: bool = True,
    delimiter: str = ",",
    encoding: str = "UTF-8",
    decimal_mark: str = ".",
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load addresses from a CSV file or directory, with support for multiline quoted values.

    Writes ``locations``. In ``strict`` mode, a malformed record or duplicate ID fails the job and leaves
    the existing table unchanged. Otherwise, the record is written to ``address_quarantine`` with its
    position and rejection reason. ``headers`` maps column names to the file's header names, for example
    ``{"latitude": "Y"}``.
    """
    store = TableStore(spark, output_dir)
    dialect = Dialect(delimiter, encoding, decimal_mark)
    records_df = location_csv.read_address_records(
        spark, f"{input_dir}/{name}", dialect, headers
    )
    if strict:
        return store.write(
            "locations",
            fail_on_malformed_records(records_df).select(*LOCATIONS_SCHEMA.names),
        )
    rejected_df = records_df.filter("problem IS NOT NULL").selectExpr(
        *RECORD_KEY, "text", "problem AS reason"
    )
    store.write("address_quarantine", rejected_df)
    return store.write(
        "locations",
        records_df.filter("problem IS NULL").select(*LOCATIONS_SCHEMA.names),
    )


def ingest_location_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the delivered CSV lines into typed columns and quarantine malformed lines.

    Writes ``location_deliveries`` and ``location_quarantine``.
    """
    store = TableStore(spark, output_dir)
    lines_df = InputFolder(spark, input_dir).read("location_lines").distinct()
    parsed_df = stage(location_csv.parse_lines(lines_df))
    store.write("location_quarantine", location_csv.get_rejected_lines(parsed_df))
    return store.write("location_deliveries", location_csv.get_valid_lines(parsed_df))


def upsert_locations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected addresses into the location table and return each row with its change type.

    Writes ``locations``, merging into the output directory's existing table if there is one.
    """
    inputs = InputFolder(spark, input_dir)
    store = TableStore(spark, output_dir)
    existing_df = (
        store.read("locations") if store.has("locations") else inputs.read("locations")
    )
    incoming_df = location_csv.get_valid_lines(
        location_csv.parse_lines(inputs.read("location_lines"))
    )
    merged_df = updates.upsert_locations(existing_df, incoming_df)
    store.write("locations", merged_df.drop("change"))
    return merged_df


def import_footprint_wkb(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the WKB building footprints and summarize every geometry, including malformed ones.

    Writes the successfully decoded points and polygons to ``footprint_shapes``.
    """
    raw_df = (
        InputFolder(spark, input_dir).read("footprints").select("footprint_id", "wkb")
    )
    decoded_df = stage(footprints.decode_footprints(raw_df))
    valid_df = decoded_df.filter("point IS NOT NULL OR geometry IS NOT NULL")
    TableStore(spark, output_dir).write("footprint_shapes", valid_df)
    return footprints.summarize_shapes(decoded_df)


def build_reference_locations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a ground-truth location from each footprint that has a geometry and a street address.

    Writes ``footprint_locations`` and ``rejected_footprints``.
    """
    study = Study(spark, input_dir)
    store = TableStore(spark, output_dir)
    decoded_df = footprints.decode_footprints(study.inputs.read("footprints"))
    converted_df = stage(
        convert_footprints_to_locations(decoded_df, study.layers.counties)
    )
    rejected_df = converted_df.filter("reason IS NOT NULL").select(
        "footprint_id", "layer", "reason"
    )
    store.write("rejected_footprints", rejected_df)
    return store.write(
        "footprint_locations", converted_df.filter("reason IS NULL").drop("reason")
    )


def ingest_shapefile_layers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load shapefiles into a single polygon table and return a summary of each record.

    Writes ``filed_areas`` and ``rejected_sets``.
    """
    store = TableStore(spark, output_dir)
    decoded_df = stage(
        shapefiles.decode_shapefiles(InputFolder(spark, input_dir).read("layer_files"))
    )
    store.write("rejected_sets", shapefiles.rejected_sets(decoded_df))
    polygons_df = store.write("filed_areas", shapefiles.get_valid_polygons(decoded_df))
    return shapefiles.summarize_polygons(polygons_df)


def publish_boundary_layers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the census areas partitioned by layer and state, and return an inventory of the output.

    Writes ``boundary_layers``.
    """
    areas_df = InputFolder(spark, input_dir).read("census_areas")
    published_df = boundary_layers.publish_layers(
        areas_df, TableStore(spark, output_dir)
    )
    return boundary_layers.build_layer_inventory(published_df)


def load_ruca_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean the rural-urban commuting area (RUCA) worksheet into a lookup with one row per 2010 tract."""
    return build_ruca_lookup(InputFolder(spark, input_dir).read("ruca_sheet"))

"""Data quality checks for locations, stored candidates and boundary layers."""

from pyspark.sql import DataFrame, SparkSession

from tractmark.functions.basics import aliased_columns
from tractmark.functions.geometry import hole_count, vertices
from tractmark.operators import overlay
from tractmark.operators.dissolve import dissolve
from tractmark.operators.joins import DuplicateKeyError
from tractmark.plans import candidates, locations
from tractmark.plans.diagnostics import (
    compute_filing_impact,
    count_locations_per_overlap_group,
)
from tractmark.plans.duplicates import find_duplicate_groups
from tractmark.plans.study import Study
from tractmark.sources.ruca import build_ruca_lookup
from tractmark.sources.scratch import stage
from tractmark.sources.shapefiles import get_valid_polygons, decode_shapefiles
from tractmark.sources.store import TableStore


def flag_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag addresses that do not identify a building: blank, PO box or missing a house number."""
    return locations.address_flags(Study(spark, input_dir).locations)


def group_duplicate_locations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    within_m: float = 50,
    max_edits: int = 2,
) -> DataFrame:
    """Group duplicate locations that refer to the same building, including fuzzy address matches.

    Writes the first location of each group to ``distinct_locations``.
    """
    locations_df = Study(spark, input_dir).locations
    groups_df = stage(find_duplicate_groups(locations_df, within_m, max_edits))
    deduplicated_df = locations_df.join(
        groups_df.filter("NOT kept"), "location_id", "anti"
    )
    TableStore(spark, output_dir).write("distinct_locations", deduplicated_df)
    return groups_df


def state_qc_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that each ground-truth position is within the state given in its address."""
    study = Study(spark, input_dir)
    qc_df = study.enrich(study.locations.filter("latitude IS NOT NULL"), check=True)
    return qc_df.select("location_id", "state_abbr", "state_spatial", "qc_fail")


def misplaced_city_batches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinguish towns whose positions are systematically in another state from isolated errors."""
    study = Study(spark, input_dir)
    return locations.find_misplaced_towns(study.enrich(study.locations, check=True))


def suggest_position_repairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest corrections for positions that fail QC because of swapped coordinates or sign errors."""
    study = Study(spark, input_dir)
    return locations.suggest_coordinate_fixes(
        study.enrich(study.locations, check=True), study.layers.states
    )


def tract_vintage_crosswalk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a crosswalk between 2010 and 2020 tracts, weighted by trusted address counts."""
    study = Study(spark, input_dir)
    trusted_df = study.enrich(study.locations, check=True, tracts=True).filter(
        "NOT qc_fail"
    )
    return locations.build_tract_crosswalk(trusted_df, study.layers.commuting)


def county_crosscheck(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check the county containing each position against the counties of its ZIP code."""
    study = Study(spark, input_dir)
    crosswalk_df = study.inputs.read("zip_counties")
    return locations.check_zip_county_consistency(
        study.locations, study.layers.counties, crosswalk_df
    )


def point_in_area_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """List all census areas that contain each location, by layer."""
    study = Study(spark, input_dir)
    areas_df = study.inputs.read("census_areas")
    return locations.match_locations_to_areas(
        study.locations, areas_df, study.layers.all_census
    )


def layer_coverage_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find states and tracts that cannot be classified because they are missing from a reference table."""
    inputs = Study(spark, input_dir).inputs
    ruca_df = build_ruca_lookup(inputs.read("ruca_sheet"))
    return locations.find_coverage_gaps(
        inputs.read("locations"), inputs.read("census_areas"), ruca_df
    )


def validate_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stored results with unknown locations, invalid coordinates or invalid confidence values."""
    study = Study(spark, input_dir)
    return candidates.problems(study.candidates, study.locations)


def border_candidate_audit(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """List candidates on a tract border. With ``strict``, raise an error if there are any."""
    study = Study(spark, input_dir)
    border_candidates_df = candidates.find_tract_border_candidates(
        study.candidates, study.layers.tracts
    )
    if strict and (n_candidates := border_candidates_df.count()):
        raise DuplicateKeyError(f"{n_candidates} candidates lie in more than one tract")
    return border_candidates_df


def candidate_spread(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the spatial spread and centroid of the results in each geocoder response."""
    study = Study(spark, input_dir)
    return candidates.compute_response_spreads(study.candidates, study.long_replies)


def fallback_point_hotspots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find fallback points, such as town centres, that a geocoder returns for many distinct addresses."""
    study = Study(spark, input_dir)
    return candidates.find_hotspots(study.candidates, study.locations)


def tribal_overlap_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group overlapping tribal areas into connected components and count the locations in each."""
    study = Study(spark, input_dir)
    tribal_index = study.layers.tribal
    groups_df = overlay.overlap_groups(
        study.inputs.read("tribal_areas"), "area_id", tribal_index
    )
    return count_locations_per_overlap_group(groups_df, study.locations, tribal_index)


def filed_area_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each area in the filed shapefiles, count the locations it would reclassify as tribal if adopted."""
    study = Study(spark, input_dir)
    filed_areas_df = stage(
        get_valid_polygons(decode_shapefiles(study.inputs.read("layer_files")))
    )
    return compute_filing_impact(filed_areas_df, study.locations, study.layers.tribal)


def dissolve_tribal_areas(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dissolve the tribal areas into a non-overlapping outline with one row per connected polygon.

    Writes ``tribal_outline``.
    """
    dissolved_df = dissolve(
        Study(spark, input_dir).inputs.read("tribal_areas"), "area_id"
    )
    count_columns = aliased_columns(
        n_holes=hole_count("geometry"), n_vertices=f"size({vertices('geometry')})"
    )
    outline_df = dissolved_df.select(
        "area_id", "polygon_no", "n_areas", *count_columns, "geometry"
    )
    return TableStore(spark, output_dir).write("tribal_outline", outline_df)

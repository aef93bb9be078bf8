"""Jobs that analyze geocoding errors and their downstream impact."""

from pyspark.sql import DataFrame, SparkSession

from tractmark.geocoders import GEOCODERS
from tractmark.plans import diagnostics, linkage
from tractmark.plans.address_agreement import error_by_agreement
from tractmark.plans.candidates import normalize, with_tract
from tractmark.plans.comparison import best_available
from tractmark.plans.evaluation import reference_points
from tractmark.plans.strategies import BEST_AVAILABLE, STRATEGIES, resolve_all
from tractmark.plans.study import Study
from tractmark.sources.ruca import extract_tract_populations


def geocoder_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure pairwise geocoder agreement and how often a pair agrees on a wrong result."""
    return diagnostics.compute_geocoder_agreement(
        Study(spark, input_dir).exploration(tracts=True)
    )


def matched_address_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report geocoding error by whether the matched house number, street and ZIP code agree with the input."""
    study = Study(spark, input_dir)
    trusted_df = study.enrich(study.locations, check=True, tracts=True).filter(
        "NOT qc_fail"
    )
    results = {
        name: study.inputs.read(geocoder.table)
        for name, geocoder in GEOCODERS.items()
        if geocoder.matched_fields
    }
    return error_by_agreement(
        with_tract(normalize(results, matched=True), study.layers.tracts), trusted_df
    )


def doubtful_true_positions(spark: SparkSession, input_dir: str) -> DataFrame:
    """List ground-truth positions that all three geocoders disagree with, for manual review."""
    return diagnostics.find_suspect_ground_truth(Study(spark, input_dir).comparison())


def class_misclassification(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how often geocoding assigns an address to the wrong location class."""
    study = Study(spark, input_dir)
    reference_points_df = reference_points(study.trusted_truth(classes=True))
    return diagnostics.compute_class_confusion(
        reference_points_df, study.resolved_addresses()
    )


def tract_count_bias(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each tract's ground-truth address count with its geocoded address count."""
    study = Study(spark, input_dir)
    return diagnostics.compute_tract_count_bias(
        study.resolve(BEST_AVAILABLE), study.layers.areas("tract_2020")
    )


def linked_measure_bias(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the bias each strategy introduces in the population density linked to an address."""
    study = Study(spark, input_dir)
    layers = study.layers
    layers.prepare("states", "tracts", "commuting")
    exploration_df = study.exploration(tracts=True)
    resolved_df = resolve_all(
        exploration_df,
        STRATEGIES,
        layers.tracts,
        study.long_replies,
        linkage.TRUE_POSITION_COLUMNS,
    )
    populations_df = extract_tract_populations(study.inputs.read("ruca_sheet"))
    densities_df = linkage.compute_log_densities(
        layers.areas("tract_2010"), populations_df
    )
    return linkage.compute_measure_bias(
        resolved_df, STRATEGIES, layers.commuting, densities_df
    )


def border_distance_risk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the risk of a wrong tract assignment by an address's distance from the tract border."""
    study = Study(spark, input_dir)
    return diagnostics.compute_border_risk(
        study.exploration(tracts=True), study.layers.areas("tract_2020")
    )


def wrong_tract_hops(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many adjacency hops separate wrongly assigned tracts from the correct ones."""
    study = Study(spark, input_dir)
    return diagnostics.compute_tract_hops(
        study.exploration(tracts=True), study.layers.areas("tract_2020")
    )


def worst_geocodes_by_tract(
    spark: SparkSession, input_dir: str, places: int = 3
) -> DataFrame:
    """List the accepted geocodes with the largest errors in each tract, for manual review."""
    best_df = best_available(
        Study(spark, input_dir).comparison(check=True, tracts=True)
    )
    return diagnostics.get_largest_errors_per_tract(best_df, places)

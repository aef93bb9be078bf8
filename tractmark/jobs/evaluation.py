"""Jobs that build the main geocoder evaluation tables, individually or as a full report."""

from pyspark.sql import DataFrame, SparkSession

from tractmark.concurrency import run_concurrently
from tractmark.plans import evaluation, report_sets, updates
from tractmark.plans.comparison import best_available
from tractmark.plans.evaluation import aggregate_per_response
from tractmark.plans.locations import compute_qc_totals
from tractmark.plans.reporting import write_reports
from tractmark.plans.stages import StageTables
from tractmark.plans.study import Study
from tractmark.sources.store import TableStore


def qc_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the addresses that were read, excluded by the state QC check, and retained."""
    study = Study(spark, input_dir)
    return compute_qc_totals(study.enrich(study.locations, check=True))


def reference_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ground-truth locations with their tract, class and map region."""
    truth_df = Study(spark, input_dir).trusted_truth(tracts=True, classes=True)
    return evaluation.reference_points(truth_df)


def region_extents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the bounding box of the ground-truth locations in each map region."""
    truth_df = Study(spark, input_dir).trusted_truth(tracts=True)
    return evaluation.compute_region_extents(evaluation.reference_points(truth_df))


def class_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the ground-truth locations by class."""
    truth_df = Study(spark, input_dir).trusted_truth(classes=True)
    return evaluation.class_counts(evaluation.reference_points(truth_df))


def state_class_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the ground-truth locations by class for every state and territory."""
    study = Study(spark, input_dir)
    points_df = evaluation.reference_points(study.trusted_truth(classes=True))
    return evaluation.count_by_state_and_class(
        points_df, study.layers.areas("state_cb"), study.layers.map_states
    )


def match_rate(
    spark: SparkSession, input_dir: str, as_published: bool = False
) -> DataFrame:
    """Report how often each geocoder returns one, multiple or no usable results.

    ``as_published`` applies the counting rules of the previously published results, which exclude a
    few responses from all three categories.
    """
    rules = (
        evaluation.PUBLISHED_MATCH_RATE_RULES
        if as_published
        else evaluation.USABLE_RESULT_RULES
    )
    return evaluation.match_rate(
        aggregate_per_response(Study(spark, input_dir).comparison()), rules
    )


def precision_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the DeGAUSS match types and the scores within each type."""
    return evaluation.compute_precision_profile(
        Study(spark, input_dir, ["degauss"]).comparison()
    )


def rating_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the PostGIS ratings."""
    return evaluation.compute_rating_profile(
        Study(spark, input_dir, ["postgis"]).comparison()
    )


def rating_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the density curve of the PostGIS ratings at 512 points."""
    return evaluation.compute_rating_density(
        Study(spark, input_dir, ["postgis"]).comparison()
    )


def spatial_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each geocoder's positional error in meters, for single and multiple results."""
    return evaluation.spatial_accuracy(
        aggregate_per_response(Study(spark, input_dir).comparison())
    )


def tract_concordance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how often each geocoder matches the ground-truth tract, for single and multiple results."""
    return evaluation.tract_concordance(
        aggregate_per_response(Study(spark, input_dir).comparison(tracts=True))
    )


def class_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute all evaluation metrics by geocoder and location class."""
    comparison_df = Study(spark, input_dir).comparison(
        check=True, tracts=True, classes=True
    )
    return evaluation.class_scorecard(comparison_df)


def best_available_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the error and tract accuracy of each address's best geocode, per tier and overall."""
    comparison_df = Study(spark, input_dir).comparison(check=True, tracts=True)
    return evaluation.best_available_report(best_available(comparison_df))


def evaluation_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all twelve evaluation tables and return the summary metrics per geocoder.

    Reads the stored ``comparison`` and ``best_available`` tables, building them if needed.
    """
    return report_sets.write_evaluation(
        StageTables(Study(spark, input_dir), TableStore(spark, output_dir))
    )


def refresh_impact_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored ``comparison`` from the request log and return the key metrics before and after.

    Builds the comparison if needed and writes the five reports for the refreshed table. The refresh
    is idempotent: a rerun without new responses reports no changes.
    """
    study = Study(spark, input_dir)
    store = TableStore(spark, output_dir)
    stages = StageTables(study, store)
    before_df = stages.comparison()
    log_df = study.inputs.read("geocoder_responses")
    after_df = stages.update_comparison(
        updates.refresh_comparison(before_df, log_df, study.layers.tracts)
    )
    studies = (Study(spark, input_dir, comparison=df) for df in (before_df, after_df))
    old_reports, new_reports = map(report_sets.main_reports, studies)
    return report_sets.compare_reports(
        run_concurrently(spark, old_reports), write_reports(store, new_reports)
    )

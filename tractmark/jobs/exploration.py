"""Jobs that analyze whether geocoder confidence predicts error, as individual tables or a full report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tractmark.geocoders import GEOCODERS
from tractmark.plans import evaluation, exploration
from tractmark.plans.candidates import exclude_zip_matches
from tractmark.plans.comparison import build_comparison
from tractmark.plans.reporting import preview, write_reports
from tractmark.plans.study import Study
from tractmark.sources.scratch import stage
from tractmark.sources.store import TableStore


def error_summary_by_class(
    spark: SparkSession, input_dir: str, as_published: bool = False
) -> DataFrame:
    """Summarize error and match counts by geocoder and location class.

    ``as_published`` applies the counting rules of the previously published results, where an
    unmatched address also counts as a single match.
    """
    rules = (
        evaluation.PUBLISHED_ERROR_SUMMARY_RULES
        if as_published
        else evaluation.USABLE_RESULT_RULES
    )
    responses_df = evaluation.aggregate_per_response(
        Study(spark, input_dir).exploration(classes=True), ["loc_class"]
    )
    return exploration.summarize_errors(responses_df, ["loc_class"], rules)


def multiplicity_error(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test Nominatim's result count as a proxy for confidence, which Nominatim does not report."""
    study = Study(spark, input_dir, ["nominatim"])
    return exploration.compute_error_by_multiplicity(
        study.exploration(), study.long_replies
    )


def confidence_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the confidence bands of all geocoders by their median error."""
    return exploration.rank_confidence_bands(Study(spark, input_dir).exploration())


def confidence_ranking_by_class(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the confidence bands within each location class to check whether the ranking is consistent."""
    comparison_df = Study(spark, input_dir).exploration(classes=True)
    return exploration.rank_confidence_bands(comparison_df, ["loc_class"]).drop(
        "min_m", "max_m"
    )


def score_error_r2(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the proportion of variance in log error explained by the DeGAUSS score (R-squared)."""
    return exploration.compute_score_error_r2(
        Study(spark, input_dir, ["degauss"]).exploration()
    )


def score_error_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit linear regressions of error and log error on the DeGAUSS score, per match type."""
    return exploration.fit_score_error_trend(
        Study(spark, input_dir, ["degauss"]).exploration()
    )


def rating_error_smooth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a spline of error on the PostGIS rating to show where the rating stops being predictive."""
    return exploration.fit_rating_error_curve(
        Study(spark, input_dir, ["postgis"]).exploration()
    )


def error_trend_bands(
    spark: SparkSession, input_dir: str, level: float = 0.95
) -> DataFrame:
    """Compute confidence intervals for the linear and spline fits of error on geocoder confidence."""
    comparison_df = (
        Study(spark, input_dir, ["postgis", "degauss"])
        .exploration()
        .filter("gc_diff_m IS NOT NULL")
    )
    errors_df = stage(
        comparison_df.select(
            "postgis_rating", "degauss_precision", "degauss_score", "gc_diff_m"
        )
    )
    return exploration.compute_trend_intervals(errors_df, level)


def error_box_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute box plot statistics for errors up to 1,000 m by geocoder, class and multiplicity."""
    study = Study(spark, input_dir)
    return exploration.compute_error_boxplots(
        study.comparison(check=True, classes=True), study.long_replies
    )


def confidence_box_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute box plot statistics for error per confidence band and for Nominatim's log error."""
    study = Study(spark, input_dir)
    return exploration.compute_confidence_boxplots(
        study.exploration(), study.long_replies
    )


def confidence_error_bins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bin candidates into a 2D histogram of confidence and error, as an alternative to a scatter plot."""
    comparison_df = Study(spark, input_dir, ["postgis", "degauss"]).exploration()
    return exploration.bin_errors_by_confidence(comparison_df)


def approx_error_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each geocoder's median and tail error quantiles, per state and nationwide."""
    study = Study(spark, input_dir)
    truth_df = study.trusted_truth(tracts=True)
    df = build_comparison(
        truth_df,
        exclude_zip_matches(study.current_candidates),
        long_replies=study.long_replies,
    )
    return exploration.compute_approx_error_quantiles(df)


def exploration_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exploratory analysis tables and previews, and return the error summary per geocoder."""
    study = Study(spark, input_dir)
    comparison_df = stage(study.exploration(classes=True).drop("location_source_value"))
    responses_df = stage(
        evaluation.aggregate_per_response(comparison_df, ["loc_class"])
    )
    reports = {
        "error_summary": lambda: exploration.summarize_errors(responses_df),
        "error_summary_by_class": lambda: exploration.summarize_errors(
            responses_df, ["loc_class"]
        ),
        "multiplicity_error": lambda: exploration.compute_error_by_multiplicity(
            comparison_df, study.long_replies
        ),
        "confidence_ranking": lambda: exploration.rank_confidence_bands(comparison_df),
        "class_counts": lambda: evaluation.class_counts(
            responses_df.filter("geocoder = 'postgis'")
        ),
        "score_error_r2": lambda: exploration.compute_score_error_r2(comparison_df),
        "score_error_trend": lambda: exploration.fit_score_error_trend(comparison_df),
        "locations_preview": lambda: preview(study.locations, ["location_id"]),
    }
    for name in GEOCODERS:
        reports[f"{name}_preview"] = partial(
            preview, study.results(name), ["location_id", "result_id"]
        )
    return write_reports(TableStore(spark, output_dir), reports)["error_summary"]

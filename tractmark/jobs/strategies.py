"""Jobs that run and compare strategies for combining geocoder results into one geocode per address."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tractmark.plans import strategies, strategy_scores
from tractmark.plans.candidates import has_large_responses
from tractmark.plans.comparison import build_comparison
from tractmark.plans.strategies import CASCADES, STRATEGIES, Strategy
from tractmark.plans.study import Study
from tractmark.sources.comparison_csv import read_comparison_csv
from tractmark.sources.store import TableStore


def resolve_addresses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each address to its best geocode, tract and class without using ground truth.

    Writes ``resolved_addresses``.
    """
    resolved_df = Study(spark, input_dir).resolved_addresses()
    return TableStore(spark, output_dir).write("resolved_addresses", resolved_df)


def strategy_best_available(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select each location's best single result across all three geocoders."""
    return Study(spark, input_dir).resolve(strategies.BEST_AVAILABLE)


def strategy_two_geocoders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the best single result from PostGIS and DeGAUSS, using a stricter rating threshold."""
    return Study(spark, input_dir, ["postgis", "degauss"]).resolve(
        strategies.TWO_GEOCODERS
    )


def strategy_centroid_all(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the centroid of all acceptable results, including those from multi-result responses."""
    return Study(spark, input_dir).resolve(strategies.ALL_ACCEPTABLE)


def strategy_centroid_singletons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the centroid of the acceptable results from single-result responses."""
    return Study(spark, input_dir).resolve(strategies.ACCEPTABLE_SINGLETONS)


def strategy_postgis_only(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the PostGIS result regardless of its rating."""
    return Study(spark, input_dir, ["postgis"]).resolve(strategies.POSTGIS_ONLY)


def strategy_degauss_only(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the centroid of the DeGAUSS results if they are within 100 m of each other."""
    return Study(spark, input_dir, ["degauss"]).resolve(strategies.DEGAUSS_ONLY)


def geometric_median_fusion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the geometric median of all acceptable results, which is robust to a single outlier."""
    study = Study(spark, input_dir)
    return strategies.compute_geometric_medians(study.exploration(), study.long_replies)


def compare_strategies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    comparison_csv: str | None = None,
) -> DataFrame:
    """Compare the six strategies by correct, misclassified and missing tracts, and by cost.

    If ``comparison_csv`` is set, ground-truth positions and candidates are read from that file, and only
    the tracts come from the input directory. Writes ``strategy_summary``.
    """
    study = Study(spark, input_dir)
    resolved_df = (
        _resolve_strategies_from_csv(study, comparison_csv)
        if comparison_csv
        else _resolve_strategies(study)
    )
    summary_df = strategy_scores.summarize_strategies(
        strategy_scores.count_outcomes(resolved_df, STRATEGIES)
    )
    return TableStore(spark, output_dir).write("strategy_summary", summary_df)


def compare_strategies_as_published(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the strategies using the formulas of the previously published results, for comparability."""
    return strategy_scores.summarize_strategies_as_published(
        _count_outcomes(Study(spark, input_dir))
    )


def strategy_scores_by_class(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare and rank the strategies within each location class."""
    return strategy_scores.compute_scores_by_class(
        _count_outcomes(Study(spark, input_dir), classes=True)
    )


def strategy_tier_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the usage and accuracy of each tier in the two cascades."""
    return strategy_scores.compute_scores_by_tier(
        _count_outcomes(Study(spark, input_dir), CASCADES)
    )


def strategy_call_cost(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the calls to each geocoder, assuming the cascades short-circuit once the result is determined."""
    return strategy_scores.compute_call_costs(
        _count_outcomes(Study(spark, input_dir), CASCADES)
    )


def rating_threshold_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the trade-off between incorrect and missing tracts by rating threshold and use of Nominatim."""
    return strategy_scores.sweep_rating_thresholds(
        Study(spark, input_dir).exploration(tracts=True)
    )


def strategy_bootstrap_intervals(
    spark: SparkSession, input_dir: str, resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Bootstrap 95% confidence intervals for each strategy's tract accuracy and its gap to the best tier."""
    resolved_df = _resolve_strategies(Study(spark, input_dir))
    return strategy_scores.compute_bootstrap_intervals(
        resolved_df, STRATEGIES, resamples, seed
    )


def _resolve_strategies(
    study: Study, chosen: Sequence[Strategy] = STRATEGIES, classes: bool = False
) -> DataFrame:
    comparison_df = study.exploration(tracts=True, classes=classes)
    return strategies.resolve_all(
        comparison_df, chosen, study.layers.tracts, study.long_replies
    )


def _count_outcomes(
    study: Study, chosen: Sequence[Strategy] = STRATEGIES, classes: bool = False
) -> DataFrame:
    return strategy_scores.count_outcomes(
        _resolve_strategies(study, chosen, classes), chosen
    )


def _resolve_strategies_from_csv(study: Study, path: str) -> DataFrame:
    truth_df, candidates_df = read_comparison_csv(study.inputs.spark, path)
    tracts = study.layers.tracts
    large_responses = has_large_responses(candidates_df)
    truth_df = tracts.first_holding(
        truth_df, "lat_input", "long_input", "tract_geoid_true"
    )
    comparison_df = build_comparison(
        truth_df, candidates_df, tracts, long_replies=large_responses
    )
    return strategies.resolve_all(comparison_df, STRATEGIES, tracts, large_responses)

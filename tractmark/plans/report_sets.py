"""Build sets of reports from a stored comparison table, and compare metrics between two sets."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tractmark.concurrency import run_concurrently
from tractmark.functions.basics import array, aliased_columns, quoted, struct
from tractmark.operators.joins import union_by_name
from tractmark.plans import evaluation, strategy_scores
from tractmark.plans.comparison import best_available, extract_ground_truth
from tractmark.plans.evaluation import aggregate_per_response
from tractmark.plans.locations import compute_qc_totals
from tractmark.plans.reporting import write_reports
from tractmark.plans.stages import StageTables
from tractmark.plans.strategies import STRATEGIES, resolve_all
from tractmark.plans.study import Study
from tractmark.sources.scratch import stage

# Maps each main report to its (dimension columns, metric columns).
_MAIN_METRICS = {
    "match_rate": (["geocoder"], ["pct_single", "pct_multiple", "pct_none"]),
    "tract_concordance": (
        ["geocoder"],
        ["pct_single_correct", "pct_all_correct", "pct_any_correct"],
    ),
    "spatial_accuracy": (["geocoder", "multiplicity"], ["mean_m", "median_m"]),
    "best_available_report": (["tier"], ["n", "median_error_m", "pct_correct"]),
    "compare_strategies": (
        ["strategy"],
        ["pct_identified", "pct_misclassified", "pct_missing"],
    ),
}


def write_evaluation(stages: StageTables) -> DataFrame:
    """Write the twelve evaluation reports alongside the stage tables and return the headline metrics."""
    study, store = stages.study, stages.store
    comparison = stages.comparison()
    # Materialize inputs shared by several reports so each aggregation of the comparison runs once.
    shared_inputs = {
        "chosen": stages.best_available,
        "replies": lambda: stage(aggregate_per_response(comparison)),
        "truth": lambda: stage(extract_ground_truth(comparison)),
        "outlines": lambda: study.layers.map_states,
    }
    best_geocodes, responses, ground_truth, boundaries = run_concurrently(
        store.spark, shared_inputs
    ).values()
    points = evaluation.reference_points(ground_truth)
    states = study.layers.areas("state_cb")
    qc_df = ground_truth.selectExpr("lat_input AS latitude", "input_qc_fail AS qc_fail")
    missing_latitude_df = study.locations.select("latitude").filter("latitude IS NULL")
    report_builders = {
        "rating_density": lambda: evaluation.compute_rating_density(comparison),
        "precision_profile": lambda: evaluation.compute_precision_profile(comparison),
        "rating_profile": lambda: evaluation.compute_rating_profile(comparison),
        "class_scorecard": lambda: evaluation.class_scorecard(comparison),
        "best_available_report": lambda: evaluation.best_available_report(
            best_geocodes
        ),
        "spatial_accuracy": lambda: evaluation.spatial_accuracy(responses),
        "match_rate": lambda: evaluation.match_rate(responses),
        "tract_concordance": lambda: evaluation.tract_concordance(responses),
        "state_class_counts": lambda: evaluation.count_by_state_and_class(
            points, states, boundaries
        ),
        "region_extents": lambda: evaluation.compute_region_extents(points),
        "class_counts": lambda: evaluation.class_counts(points),
        "qc_counts": lambda: compute_qc_totals(
            union_by_name([qc_df, missing_latitude_df])
        ),
    }
    return evaluation.build_headline_metrics(write_reports(store, report_builders))


def main_reports(study: Study) -> dict[str, Callable[[], DataFrame]]:
    """Return builders for the five reports that evaluate geocoders and strategies, keyed by name."""
    comparison = study.comparison(check=True, tracts=True)
    responses = stage(aggregate_per_response(comparison))

    def compare_strategies() -> DataFrame:
        exploration_df = study.exploration(tracts=True)
        results = resolve_all(
            exploration_df, STRATEGIES, study.layers.tracts, study.long_replies
        )
        return strategy_scores.summarize_strategies(
            strategy_scores.count_outcomes(results, STRATEGIES)
        )

    return {
        "match_rate": lambda: evaluation.match_rate(responses),
        "tract_concordance": lambda: evaluation.tract_concordance(responses),
        "spatial_accuracy": lambda: evaluation.spatial_accuracy(responses),
        "best_available_report": lambda: evaluation.best_available_report(
            best_available(comparison)
        ),
        "compare_strategies": compare_strategies,
    }


def compare_reports(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Full outer join the metrics from two sets of :func:`main_reports`; missing values are null."""
    before_df = _unpivot_metrics(before, "value_before")
    after_df = _unpivot_metrics(after, "value_after")
    return before_df.join(after_df, ["report", "subject", "measure"], "full")


def _unpivot_metrics(reports: Mapping[str, DataFrame], value_column: str) -> DataFrame:
    def unpivot_report(
        name: str, dimensions: list[str], metrics: list[str]
    ) -> DataFrame:
        metric_structs = array(
            struct(measure=quoted(column), **{value_column: f"double({column})"})
            for column in metrics
        )
        projection = aliased_columns(
            report=quoted(name),
            subject=f"concat_ws(' ', {', '.join(dimensions)})",
            cells=metric_structs,
        )
        return (
            reports[name]
            .select(*projection)
            .selectExpr("report", "subject", "inline(cells)")
        )

    return union_by_name(
        unpivot_report(name, *columns) for name, columns in _MAIN_METRICS.items()
    )

"""Core evaluation metrics: match rate, match type and score, positional error, and tract concordance."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tractmark.functions.basics import (
    Sql,
    is_one_of,
    aliased_columns,
    percent,
    with_columns,
)
from tractmark.functions.classes import NONURBAN, TERRITORY, TRIBAL, URBAN, map_pane
from tractmark.geocoders import STREET_LEVEL_PRECISIONS
from tractmark.operators.area_index import AreaIndex
from tractmark.operators.curves import kernel_density
from tractmark.operators.joins import union_by_name
from tractmark.operators.quantiles import MEDIAN, Q25, Q75, summarize
from tractmark.schemas import RESPONSE_KEY

# Conditions for a single match, multiple matches and no match. Every response meets exactly one.
USABLE_RESULT_RULES = {
    "single": "n_points = 1",
    "multiple": "n_points > 1",
    "none": "n_points = 0",
}
# Rules used for previously published figures. The match rate left multi-result responses without
# coordinates out of every category. The error summary also counted a non-match as a single match.
PUBLISHED_MATCH_RATE_RULES = USABLE_RESULT_RULES | {
    "none": "n_points = 0 AND multiplicity = 'Single'"
}
PUBLISHED_ERROR_SUMMARY_RULES = PUBLISHED_MATCH_RATE_RULES | {
    "single": "multiplicity = 'Single'",
    "multiple": "multiplicity = 'Multiple'",
}

_CLASS_COLUMNS = {
    "n_nonurban": NONURBAN,
    "n_urban": URBAN,
    "n_tribal": TRIBAL,
    "n_territory": TERRITORY,
}


def aggregate_per_response(
    comparison: DataFrame, location_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per location and geocoder, so that reports weight all locations equally.

    ``error_m`` is the mean error of the response's results, or null if any error is null. The tract
    correctness flags ignore results without a tract. ``location_cols`` lists extra columns to keep.
    """
    aggregates = {
        "n_points": "count(lat_gc)",
        "multiplicity": multiplicity_label("count(*)"),
        "error_m": "if(count(gc_diff_m) = count(*), avg(gc_diff_m), NULL)",
    }
    if "gc_tract_correct" in comparison.columns:
        aggregates |= {
            "all_right": "bool_and(gc_tract_correct)",
            "any_right": "bool_or(gc_tract_correct)",
        }
    return (
        comparison.groupBy(*RESPONSE_KEY, *location_cols)
        .agg(*aliased_columns(**aggregates))
        .drop("location_id")
    )


def multiplicity_label(count: Sql) -> Sql:
    return f"if({count} > 1, 'Multiple', 'Single')"


def match_count_aggregates(rules: Mapping[str, Sql]) -> dict[str, Sql]:
    """Build count and percentage expressions per match category for :func:`aggregate_per_response` rows."""
    counts = {name: f"count_if({condition})" for name, condition in rules.items()}
    return {
        **{f"n_{name}": count for name, count in counts.items()},
        **{f"pct_{name}": percent(count, "count(*)") for name, count in counts.items()},
    }


def reference_points(ground_truth: DataFrame) -> DataFrame:
    """Return the locations that passed QC, with their map ``pane`` if the true tract is available."""
    optional_cols = [
        name
        for name in ("tract_geoid_true", "loc_class")
        if name in ground_truth.columns
    ]
    pane_cols = (
        aliased_columns(pane=map_pane("tract_geoid_true"))
        if "tract_geoid_true" in optional_cols
        else []
    )
    coord_cols = aliased_columns(latitude="lat_input", longitude="long_input")
    return ground_truth.filter("NOT input_qc_fail").select(
        "location_id", *coord_cols, *optional_cols, *pane_cols
    )


def compute_region_extents(points: DataFrame) -> DataFrame:
    """The plain bounding box of each pane; one across the antimeridian spans nearly all longitudes."""
    extent_cols = aliased_columns(
        n_locations="count(*)",
        min_lon="min(longitude)",
        max_lon="max(longitude)",
        min_lat="min(latitude)",
        max_lat="max(latitude)",
    )
    return points.groupBy("pane").agg(*extent_cols)


def class_counts(points: DataFrame) -> DataFrame:
    """Count locations per class, with a separate group for a null class."""
    return points.groupBy("loc_class").agg(*aliased_columns(n_locations="count(*)"))


def count_by_state_and_class(
    points: DataFrame, states: DataFrame, index: AreaIndex
) -> DataFrame:
    """Count the classified points within each state boundary, filling in zeros for states with none."""
    counts = (
        index.all_holding(points, "latitude", "longitude", "geoids")
        .selectExpr("explode(geoids) AS geoid", "loc_class")
        .groupBy("geoid")
        .pivot("loc_class", list(_CLASS_COLUMNS.values()))
        .count()
    )
    count_exprs = {
        name: f"coalesce(`{label}`, 0)" for name, label in _CLASS_COLUMNS.items()
    }
    count_cols = aliased_columns(**count_exprs, n_total=" + ".join(count_exprs))
    return (
        states.select("geoid", "name")
        .join(counts, "geoid", "left")
        .select("geoid", "name", *count_cols)
    )


def match_rate(
    responses: DataFrame, rules: Mapping[str, Sql] = USABLE_RESULT_RULES
) -> DataFrame:
    """Compute single, multiple and no-match rates per geocoder from :func:`aggregate_per_response` rows."""
    return responses.groupBy("geocoder").agg(
        *aliased_columns(n_locations="count(*)", **match_count_aggregates(rules))
    )


def compute_precision_profile(comparison: DataFrame) -> DataFrame:
    """Summarize DeGAUSS scores by match type, deduplicating on location, match type and score."""
    matches = (
        comparison.filter("geocoder = 'degauss'")
        .select("location_id", "degauss_precision", "degauss_score")
        .distinct()
        .select(
            *aliased_columns(
                degauss_precision="coalesce(degauss_precision, 'Missing')",
                score="degauss_score",
            )
        )
    )
    score_metrics = {
        "min_score": "min(score)",
        "mean_score": "avg(score)",
        "median_score": MEDIAN,
        "max_score": "max(score)",
    }
    metrics = {"n": "count(*)", "n_scored": "count(score)", **score_metrics}
    output_cols = aliased_columns(
        pct=percent("n", "sum(n) OVER ()"),
        **{name: f"if(n_scored = n, {name}, NULL)" for name in score_metrics},
    )
    profile = summarize(matches, ["degauss_precision"], "score", metrics)
    return profile.select("degauss_precision", "n", *output_cols)


def compute_rating_profile(comparison: DataFrame) -> DataFrame:
    """Summarize PostGIS ratings, which can exceed their documented maximum of 100."""
    ratings = (
        comparison.filter("geocoder = 'postgis'")
        .groupBy(*aliased_columns(rating="postgis_rating"))
        .count()
    )

    def count_where(condition: Sql) -> Sql:
        return f"coalesce(sum(count) FILTER (WHERE {condition}), 0)"

    metrics = {
        "n": count_where("true"),
        "min_rating": "min(rating)",
        "q25": Q25,
        "mean_rating": f"try_divide(sum(double(rating) * count), {count_where('rating IS NOT NULL')})",
        "median_rating": MEDIAN,
        "q75": Q75,
        "max_rating": "max(rating)",
        "n_missing": count_where("rating IS NULL"),
        "pct_missing": percent(count_where("rating IS NULL"), count_where("true")),
        "n_above_100": count_where("rating > 100"),
    }
    return summarize(ratings, [], "rating", metrics, weight="count")


def compute_rating_density(comparison: DataFrame) -> DataFrame:
    """Estimate the kernel density of all PostGIS ratings, including results without coordinates."""
    return kernel_density(comparison.selectExpr("postgis_rating AS rating"), "rating")


def spatial_accuracy(responses: DataFrame) -> DataFrame:
    """Summarize the untruncated error distribution of :func:`aggregate_per_response` rows."""
    metrics = {
        "n_locations": "count(*)",
        "n_measured": "count(error_m)",
        "min_m": "min(error_m)",
        "q25_m": Q25,
        "mean_m": "avg(error_m)",
        "median_m": MEDIAN,
        "q75_m": Q75,
        "max_m": "max(error_m)",
    }
    errors = responses.select("geocoder", "multiplicity", "error_m")
    return summarize(errors, ["geocoder", "multiplicity"], "error_m", metrics)


def tract_concordance(responses: DataFrame) -> DataFrame:
    """Compute tract accuracy from :func:`aggregate_per_response` rows, excluding those without a tract."""
    metrics = aliased_columns(
        n_single="count_if(is_single AND all_right IS NOT NULL)",
        n_single_correct="count_if(is_single AND all_right)",
        pct_single_correct=percent("n_single_correct", "n_single"),
        n_multiple="count_if(NOT is_single AND all_right IS NOT NULL)",
        n_all_correct="count_if(NOT is_single AND all_right)",
        pct_all_correct=percent("n_all_correct", "n_multiple"),
        n_any_correct="count_if(NOT is_single AND any_right)",
        pct_any_correct=percent("n_any_correct", "n_multiple"),
    )
    return (
        with_columns(responses, is_single="multiplicity = 'Single'")
        .groupBy("geocoder")
        .agg(*metrics)
    )


def class_scorecard(comparison: DataFrame) -> DataFrame:
    """Compute all metrics per geocoder and class, using single-result responses for locations that passed QC."""
    single_results = comparison.filter("result_count = 1 AND NOT input_qc_fail").select(
        "geocoder",
        "loc_class",
        "failure",
        "postgis_rating",
        "gc_diff_m",
        "gc_tract_correct",
        *aliased_columns(
            finds_street=is_one_of("degauss_precision", STREET_LEVEL_PRECISIONS)
        ),
    )
    pct_street_level = percent("count_if(finds_street)", "count(*)")
    metrics = {
        "n": "count(*)",
        "pct_matched": percent("count_if(NOT failure)", "count(*)"),
        "pct_acceptable": f"if(geocoder = 'degauss', {pct_street_level}, NULL)",
        "mean_rating": "avg(postgis_rating)",
        "median_error_m": MEDIAN,
        "pct_concordant": percent(
            "count_if(gc_tract_correct)", "count(gc_tract_correct)"
        ),
    }
    return summarize(single_results, ["geocoder", "loc_class"], "gc_diff_m", metrics)


def best_available_report(best_results: DataFrame) -> DataFrame:
    """Report median error and tract accuracy per tier and overall. A null tract flag counts as incorrect."""
    tier_rows = best_results.selectExpr(
        "explode(array(string(tier), 'total')) AS tier",
        "gc_diff_m",
        "gc_tract_correct",
        "true counts",
    )
    total_placeholder = best_results.sparkSession.sql(
        "SELECT 'total' AS tier, false AS counts"
    )
    metrics = {
        "n": "count_if(counts)",
        "median_error_m": MEDIAN,
        "pct_correct": percent("count_if(gc_tract_correct)", "count_if(counts)"),
    }
    return summarize(
        union_by_name([tier_rows, total_placeholder]), ["tier"], "gc_diff_m", metrics
    )


def build_headline_metrics(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row of key metrics per geocoder from the report ``tables``, which are keyed by name."""
    medians = (
        tables["spatial_accuracy"]
        .groupBy("geocoder")
        .pivot("multiplicity", ["Single", "Multiple"])
        .max("median_m")
    )
    overall = tables["best_available_report"].filter("tier = 'total'")
    return (
        tables["match_rate"]
        .join(medians, "geocoder", "left")
        .join(
            tables["tract_concordance"].select("geocoder", "pct_single_correct"),
            "geocoder",
            "left",
        )
        .select(
            "geocoder",
            "n_locations",
            "pct_single",
            "pct_multiple",
            "pct_none",
            *aliased_columns(
                median_single_m="Single",
                median_multiple_m="Multiple",
                pct_tract_correct="pct_single_correct",
            ),
            tables["qc_counts"].select("n_excluded").scalar().alias("n_excluded"),
            overall.select("pct_correct").scalar().alias("best_pct_correct"),
        )
    )

"""Summary statistics and plot data showing how well a geocoder's confidence predicts its error."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tractmark.functions.basics import (
    Sql,
    array,
    is_one_of,
    aliased_columns,
    quoted,
    struct,
    with_columns,
)
from tractmark.functions.classes import state_fips
from tractmark.functions.student import critical_t
from tractmark.functions.tiers import confidence_band
from tractmark.geocoders import STREET_LEVEL_PRECISIONS
from tractmark.operators.curves import smooth_band, smooth_curve
from tractmark.operators.joins import with_group_aggregates
from tractmark.operators.quantiles import MEDIAN, Quantile, box_stats, summarize
from tractmark.plans.candidates import IS_NOT_ZIP_MATCH, get_salt_expr
from tractmark.plans.evaluation import (
    USABLE_RESULT_RULES,
    match_count_aggregates,
    multiplicity_label,
)
from tractmark.schemas import RESPONSE_KEY

# Upper limit for linear-scale plots. Larger errors are dropped before plot statistics are computed.
PLOT_LIMIT_M = 1000

_IS_STREET_LEVEL = is_one_of("degauss_precision", STREET_LEVEL_PRECISIONS)
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_SKETCH_ACCURACY = 10_000
_POINTS_PER_LINE = 80
_MIN_ROWS_FOR_CURVE_BAND = 30


def null_above_plot_limit(error_m: Sql) -> Sql:
    """Return an expression that replaces errors above the linear-scale plot limit with null."""
    return f"if({error_m} <= {PLOT_LIMIT_M}, {error_m}, NULL)"


def summarize_errors(
    responses: DataFrame,
    group_cols: Sequence[str] = (),
    rules: Mapping[str, Sql] = USABLE_RESULT_RULES,
) -> DataFrame:
    """Summarize errors and match counts of ``aggregate_per_response`` rows by geocoder and ``group_cols``."""
    metrics = {
        "n_locations": "count(*)",
        **_error_aggregates("error_m"),
        **match_count_aggregates(rules),
    }
    return summarize(responses, ["geocoder", *group_cols], "error_m", metrics)


def compute_error_by_multiplicity(
    comparison: DataFrame, has_large_responses: bool = True
) -> DataFrame:
    """Summarize Nominatim's per-candidate error for locations with single versus multiple results."""
    metrics = {"n_candidates": "count(*)", "n_locations": "count_if(is_first)"}
    metrics |= _error_aggregates("gc_diff_m")
    labels = aliased_columns(
        multiplicity=multiplicity_label("n"), is_first="result_id = first_id"
    )
    errors = _with_confidence_band(
        comparison.filter("geocoder = 'nominatim'"), has_large_responses
    ).select(*labels, "gc_diff_m")
    return summarize(errors, ["multiplicity"], "gc_diff_m", metrics)


def rank_confidence_bands(
    comparison: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Rank confidence bands by median error within each ``group_cols`` group."""
    metrics = {"n": "count(*)", **_error_aggregates("gc_diff_m")}
    bands = summarize(
        _get_single_result_band_errors(comparison, group_cols),
        [*group_cols, "band"],
        "gc_diff_m",
        metrics,
    )
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    rank = f"row_number() OVER ({partition_clause} ORDER BY median_m, band)"
    return bands.select(*group_cols, "band", *aliased_columns(band_rank=rank), *metrics)


def compute_score_error_r2(comparison: DataFrame) -> DataFrame:
    """Compute R-squared for the regression of log error on the DeGAUSS score."""
    is_usable = "degauss_score IS NOT NULL AND gc_diff_m > 0"
    pairs = comparison.filter(_IS_STREET_LEVEL).select(
        *aliased_columns(
            x=f"if({is_usable}, degauss_score, NULL)",
            y=f"if({is_usable}, ln(gc_diff_m), NULL)",
        )
    )
    r2 = "try_divide(pow(covar_pop(x, y), 2), var_pop(x) * var_pop(y))"
    has_variance = "min(x) < max(x) AND min(y) < max(y)"
    return pairs.agg(
        *aliased_columns(
            n="count(x)",
            n_skipped="count_if(x IS NULL)",
            r2=f"if({has_variance}, least({r2}, 1), NULL)",
        )
    )


def fit_score_error_trend(comparison: DataFrame) -> DataFrame:
    """Fit a least-squares regression of error on the DeGAUSS score for each match type and error scale."""
    return _fit_score_regressions(comparison).drop("min_x", "mean_x", "max_x", "var_x")


def fit_rating_error_curve(comparison: DataFrame) -> DataFrame:
    """Return the mean and fitted error at each observed PostGIS rating, on linear and log scales."""
    points = _explode_error_scales(comparison.filter("postgis_rating IS NOT NULL"))
    return smooth_curve(points, ["error_scale"], "postgis_rating", "y")


def compute_trend_intervals(
    comparison: DataFrame, confidence_level: float = 0.95
) -> DataFrame:
    """Compute pointwise confidence intervals for :func:`fit_score_error_trend` and :func:`fit_rating_error_curve`.

    Lines are evaluated on a uniform grid and curves at each rating. Curves with too few rows get null bounds.
    """
    last_index = _POINTS_PER_LINE - 1
    line_cols = aliased_columns(
        panel="concat('degauss ', degauss_precision)",
        x=f"if(grid_no = {last_index}, max_x, min_x + grid_no * (max_x - min_x) / {last_index})",
        fitted="intercept + slope * x",
        margin="t * slope_se * sqrt(var_x + pow(x - mean_x, 2))",
    )
    lines = (
        _fit_score_regressions(comparison)
        .filter("slope_se IS NOT NULL")
        .withColumn("t", critical_t("n - 2", confidence_level))
        .transform(with_columns, grid_no=f"explode(sequence(0, {last_index}))")
        .select("error_scale", "grid_no", "n", *line_cols)
    )
    curve_cols = aliased_columns(
        panel="'postgis'",
        grid_no="row_number() OVER (PARTITION BY error_scale ORDER BY postgis_rating) - 1",
        x="double(postgis_rating)",
        margin=f"if(n >= {_MIN_ROWS_FOR_CURVE_BAND}, margin, NULL)",
    )
    rated_errors = _explode_error_scales(
        comparison.filter("postgis_rating IS NOT NULL")
    )
    curves = smooth_band(
        rated_errors, ["error_scale"], "postgis_rating", "y", confidence_level
    )
    fits = lines.unionByName(curves.select("error_scale", "n", "fitted", *curve_cols))
    bounds = aliased_columns(low="fitted - margin", high="fitted + margin")
    return fits.select("panel", "error_scale", "grid_no", "x", "n", "fitted", *bounds)


def compute_error_boxplots(
    comparison: DataFrame, has_large_responses: bool = True
) -> DataFrame:
    """Compute box plot statistics per geocoder in one pass over the full comparison.

    Two plots show per-result errors, overall and by class, excluding QC failures and ZIP matches.
    The third shows mean error per response by multiplicity, using only each response's first row.
    """
    results = with_group_aggregates(
        comparison.filter("gc_diff_m IS NOT NULL"),
        RESPONSE_KEY,
        get_salt_expr(has_large_responses),
        n="count(*)",
        first_id="min(result_id)",
        mean_m="avg(gc_diff_m)",
    )
    filtered_error = f"if(NOT input_qc_fail AND {IS_NOT_ZIP_MATCH}, {null_above_plot_limit('gc_diff_m')}, NULL)"
    response_mean = f"if(result_id = first_id AND n = result_count, {null_above_plot_limit('mean_m')}, NULL)"
    plots = [
        struct(plot="'geocoder'", subgroup="'all'", y=filtered_error),
        struct(
            plot="'class'", subgroup="coalesce(loc_class, 'none')", y=filtered_error
        ),
        struct(
            plot="'multiplicity'", subgroup=multiplicity_label("n"), y=response_mean
        ),
    ]
    values = results.selectExpr("geocoder", f"inline({array(plots)})")
    return box_stats(values, ["plot", "geocoder", "subgroup"], "y")


def compute_confidence_boxplots(
    comparison: DataFrame, has_large_responses: bool = True
) -> DataFrame:
    """Compute box plot statistics for error by confidence band and Nominatim's log error by multiplicity."""
    log_error = "if(band = 'nominatim', log10(gc_diff_m), NULL)"
    plots = [
        struct(
            plot="'band'",
            subgroup="band",
            y=f"if(n = 1, {null_above_plot_limit('gc_diff_m')}, NULL)",
        ),
        struct(plot="'nominatim_log'", subgroup=multiplicity_label("n"), y=log_error),
    ]
    values = _with_confidence_band(comparison, has_large_responses).selectExpr(
        f"inline({array(plots)})"
    )
    return box_stats(values, ["plot", "subgroup"], "y")


def bin_errors_by_confidence(comparison: DataFrame) -> DataFrame:
    """Build 2D histograms with bin widths of 5 for rating or 0.1 for score, and 0.25 for log10 error."""
    bins = aliased_columns(
        panel="concat_ws(' ', geocoder, degauss_precision)",
        confidence_bin="try_cast(floor(coalesce(postgis_rating / 5, 10 * degauss_score)) AS INT)",
        error_bin="if(gc_diff_m < 1, -1, int(floor(4 * log10(gc_diff_m))))",
    )
    has_confidence = f"postgis_rating IS NOT NULL OR degauss_score IS NOT NULL AND {_IS_STREET_LEVEL}"
    scored_errors = comparison.filter("gc_diff_m IS NOT NULL").filter(has_confidence)
    return scored_errors.groupBy(*bins).agg(*aliased_columns(n="count(*)"))


def compute_approx_error_quantiles(comparison: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 errors per geocoder, by state and overall, in one pass."""
    quantiles = (
        f"percentile_approx(gc_diff_m, array(0.5, 0.9, 0.99), {_SKETCH_ACCURACY})"
    )
    regions = array([state_fips("tract_geoid_true"), quoted("all")])
    return (
        comparison.filter("gc_diff_m IS NOT NULL AND tract_geoid_true IS NOT NULL")
        .transform(with_columns, state_fips=f"explode({regions})")
        .groupBy("geocoder", "state_fips")
        .agg(
            *aliased_columns(
                n="count(*)",
                p50_m=f"{quantiles}[0]",
                p90_m=f"{quantiles}[1]",
                p99_m=f"{quantiles}[2]",
            )
        )
    )


def _error_aggregates(error_col: str) -> dict[str, Sql | Quantile]:
    return {
        "min_m": f"min({error_col})",
        "mean_m": f"avg({error_col})",
        "median_m": MEDIAN,
        "max_m": f"max({error_col})",
    }


def _fit_score_regressions(comparison: DataFrame) -> DataFrame:
    points = _explode_error_scales(
        comparison.filter(f"{_IS_STREET_LEVEL} AND degauss_score IS NOT NULL")
    )
    moments = aliased_columns(
        n="count(*)",
        min_x="min(degauss_score)",
        mean_x="avg(degauss_score)",
        max_x="max(degauss_score)",
        mean_y="avg(y)",
        var_x="if(min(degauss_score) < max(degauss_score), var_pop(degauss_score), NULL)",
        var_y="var_pop(y)",
        covariance="covar_pop(degauss_score, y)",
    )
    residual_variance = "greatest(var_y - slope * covariance, 0)"
    regression_cols = aliased_columns(
        slope="try_divide(covariance, var_x)",
        intercept="mean_y - slope * mean_x",
        slope_se=f"sqrt(try_divide({residual_variance}, (n - 2) * var_x))",
    )
    group_cols = ["degauss_precision", "error_scale"]
    stats = points.groupBy(*group_cols).agg(*moments)
    return stats.select(
        *group_cols, "n", *regression_cols, "min_x", "mean_x", "max_x", "var_x"
    )


def _explode_error_scales(comparison: DataFrame) -> DataFrame:
    """Explode each error into one ``y`` row per ``error_scale``, dropping values outside that scale's range."""
    scales = array(
        [
            struct(error_scale="'truncated'", y=null_above_plot_limit("gc_diff_m")),
            struct(error_scale="'log10'", y="log10(gc_diff_m)"),
        ]
    )
    return comparison.selectExpr("*", f"inline({scales})").filter("y IS NOT NULL")


def _get_single_result_band_errors(
    comparison: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the error for each location and confidence band that has exactly one non-null error."""
    return (
        comparison.groupBy(
            "location_id", *group_cols, *aliased_columns(band=confidence_band())
        )
        .agg(*aliased_columns(n="count(gc_diff_m)", gc_diff_m="max(gc_diff_m)"))
        .filter("n = 1")
        .select(*group_cols, "band", "gc_diff_m")
    )


def _with_confidence_band(
    comparison: DataFrame, has_large_responses: bool
) -> DataFrame:
    """Filter to non-null errors and add ``band``, plus the count ``n`` and ``first_id`` per location and band."""
    errors = with_columns(
        comparison.filter("gc_diff_m IS NOT NULL"), band=confidence_band()
    )
    return with_group_aggregates(
        errors,
        ["location_id", "band"],
        get_salt_expr(has_large_responses),
        n="count(*)",
        first_id="min(result_id)",
    )

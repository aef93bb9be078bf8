"""Tract accuracy, geocoder call costs and confidence intervals for each strategy."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tractmark.functions.basics import (
    Sql,
    array,
    aliased_columns,
    percent,
    quoted,
    struct,
    with_columns,
)
from tractmark.functions.tiers import GOOD_RATING, NO_TIER, PERFECT_RATING, TierRules
from tractmark.geocoders import ALL_GEOCODERS
from tractmark.operators.joins import union_by_name
from tractmark.plans.strategies import (
    BEST_AVAILABLE,
    POSTGIS_ONLY,
    TWO_GEOCODERS,
    Strategy,
    outcome,
)

RATING_LIMITS = range(0, 101, 5)

_INTERVALS_SCHEMA = """strategy string, n_locations bigint, pct_identified double, pct_low double,
    pct_high double, gap double, gap_low double, gap_high double"""


def count_outcomes(results: DataFrame, strategies: Sequence[Strategy]) -> DataFrame:
    """Count locations (``n``) by strategy, class, tier and outcome. All scores use this small aggregate.

    Each strategy also gets a row with its ``calls`` and ``n`` = 0, so it is reported even for empty input.
    """

    def outcome_struct(strategy: Strategy) -> Sql:
        has_tier = "tier" in strategy.fields
        return struct(
            strategy=quoted(strategy.label),
            tier=f"{strategy.column}.tier" if has_tier else "int(NULL)",
            chosen=f"{strategy.column}.geocoder" if has_tier else "string(NULL)",
            has_point=f"{strategy.column}.lat IS NOT NULL",
            outcome=outcome(f"{strategy.column}.tract_geoid"),
        )

    class_cols = [name for name in results.columns if name == "loc_class"]
    counts = (
        results.selectExpr(
            *class_cols,
            "n_candidates_in_tracts",
            f"inline({array(map(outcome_struct, strategies))})",
        )
        .groupBy("strategy", *class_cols, "tier", "chosen", "has_point", "outcome")
        .agg(
            *aliased_columns(
                n="count(*)", n_candidates_in_tracts="sum(n_candidates_in_tracts)"
            )
        )
    )
    strategy_calls = array(
        struct(strategy=quoted(s.label), calls=f"int({s.calls or 'NULL'})")
        for s in strategies
    )
    return _with_empty_row(counts, f"inline({strategy_calls})")


def summarize_strategies(counts: DataFrame) -> DataFrame:
    """Return geocoder calls per 100 locations and outcome percentages for each strategy."""
    cascade_calls = f"2 * sum(n) - {_count_locations_where(f'tier = {PERFECT_RATING}')}"
    metrics = aliased_columns(
        n_locations="sum(n)",
        geocodes_per_100=_calls_per_100(cascade_calls),
        **_outcome_percentages(),
    )
    return counts.groupBy("strategy").agg(*metrics)


def summarize_strategies_as_published(counts: DataFrame) -> DataFrame:
    """Reproduce the originally published summary, which derived "missing" from row counts.

    In that version, a centroid outside every tract counts toward no outcome, a single geocoder never
    reports a miss, and each rejected candidate of the two-geocoder cascade counts as one
    misclassified location.
    """
    n_rejected = "coalesce(sum(n_candidates_in_tracts) FILTER (WHERE tier IS NULL), 0)"
    n_rows = f"({_count_locations_where('tier IS NOT NULL')} + {n_rejected})"
    is_cascade = f"strategy = {quoted(TWO_GEOCODERS.label)}"
    n_missing = f"""CASE
        WHEN {is_cascade} THEN sum(n) - {n_rows}
        WHEN strategy = {quoted(POSTGIS_ONLY.label)} THEN 0
        ELSE {_count_locations_where("NOT has_point")}
    END"""
    n_misclassified = f"{_count_outcome('wrong')} + if({is_cascade}, {n_rejected}, 0)"
    metrics = aliased_columns(
        n_locations="sum(n)",
        geocodes_per_100=_calls_per_100(
            f"2 * {n_rows} - {_count_locations_where(f'tier = {PERFECT_RATING}')}"
        ),
        pct_identified=percent(_count_outcome("correct"), "sum(n)"),
        pct_misclassified=percent(n_misclassified, "sum(n)"),
        pct_missing=percent(n_missing, "sum(n)"),
    )
    return counts.groupBy("strategy").agg(*metrics)


def compute_scores_by_class(counts: DataFrame) -> DataFrame:
    """Compute outcome percentages by location class. Strategies with equal accuracy share a rank."""
    rank = "rank() OVER (PARTITION BY loc_class ORDER BY pct_identified DESC)"
    grouped = counts.where("n > 0").groupBy("strategy", "loc_class")
    return with_columns(
        grouped.agg(*aliased_columns(n_locations="sum(n)", **_outcome_percentages())),
        rank_in_class=rank,
    )


def compute_scores_by_tier(counts: DataFrame) -> DataFrame:
    """Compute outcome percentages by cascade tier. Unresolved locations have no tier and are excluded."""
    grouped = counts.where("tier IS NOT NULL").groupBy("strategy", "tier")
    return grouped.agg(*aliased_columns(n="sum(n)", **_outcome_percentages())).drop(
        "pct_missing"
    )


def compute_call_costs(counts: DataFrame) -> DataFrame:
    """Count calls per geocoder, assuming a cascade short-circuits once no later result could rank higher."""
    is_called = f"""CASE geocoder
        WHEN 'postgis' THEN true
        WHEN 'degauss' THEN coalesce(tier, {NO_TIER}) > {PERFECT_RATING}
        ELSE coalesce(tier, {NO_TIER}) > {GOOD_RATING} AND strategy = {quoted(BEST_AVAILABLE.label)}
    END"""
    metrics = aliased_columns(
        n_calls=_count_locations_where(is_called),
        n_chosen=_count_locations_where("chosen = geocoder"),
        calls_per_100=percent(_count_locations_where(is_called), "sum(n)"),
    )
    geocoder_counts = with_columns(
        counts, geocoder=f"explode({array(map(quoted, ALL_GEOCODERS))})"
    )
    return geocoder_counts.groupBy("strategy", "geocoder").agg(*metrics)


def sweep_rating_thresholds(
    comparison: DataFrame, thresholds: Sequence[int] = RATING_LIMITS
) -> DataFrame:
    """Count best-available outcomes for each rating threshold, with and without Nominatim.

    Locations are pre-aggregated by their candidate profile under the most permissive threshold, so
    the parameter grid is exploded over a few thousand profiles rather than every location.
    """
    permissive_tier = TierRules(rating_limit=max(thresholds)).tier()
    candidate = struct(
        tier=permissive_tier,
        geocoder="geocoder",
        rating="postgis_rating",
        outcome=outcome("tract_geoid"),
    )
    is_eligible = f"tract_geoid IS NOT NULL AND {permissive_tier} != {NO_TIER}"
    best_candidates = array(
        f"min(offer) FILTER (WHERE geocoder = '{name}')" for name in ALL_GEOCODERS
    )
    profiles = (
        with_columns(comparison, offer=f"if({is_eligible}, {candidate}, NULL)")
        .groupBy("location_id")
        .agg(*aliased_columns(offers=best_candidates))
        .groupBy("offers")
        .agg(*aliased_columns(n="count(*)"))
    )
    is_allowed = f"""(offer.tier != {GOOD_RATING} OR offer.rating <= rating_limit)
        AND (offer.geocoder != 'nominatim' OR use_nominatim)"""
    outcome_counts = {
        f"n_{name}": _count_outcome(name)
        for name in ("correct", "wrong", "missing", "unknown")
    }
    return (
        with_columns(
            _with_empty_row(profiles),
            rating_limit=f"explode({array(map(str, thresholds))})",
        )
        .transform(with_columns, use_nominatim="explode(array(true, false))")
        .transform(
            with_columns, best=f"array_min(filter(offers, offer -> {is_allowed}))"
        )
        .transform(with_columns, outcome="coalesce(best.outcome, 'missing')")
        .groupBy("rating_limit", "use_nominatim")
        .agg(
            *aliased_columns(
                **outcome_counts,
                n_tier3=_count_locations_where(f"best.tier = {GOOD_RATING}"),
            )
        )
    )


def compute_bootstrap_intervals(
    results: DataFrame, strategies: Sequence[Strategy], n_resamples: int, seed: int
) -> DataFrame:
    """Compute 95% confidence intervals for each strategy's tract accuracy and its gap to the first strategy.

    Locations differ only in which strategies identify their tract. Spark counts those patterns (at most
    64 for six strategies); a multinomial draw over them is equivalent to resampling the locations.
    """
    hits = array(
        f"int(({s.column}.tract_geoid = tract_geoid_true) IS TRUE)" for s in strategies
    )
    patterns = results.groupBy(*aliased_columns(hits=hits)).agg(
        *aliased_columns(n="count(*)")
    )
    patterns = _with_empty_row(patterns, f"array_repeat(0, {len(strategies)}) AS hits")
    labels = [strategy.label for strategy in strategies]

    def compute_intervals(pattern_counts: pd.DataFrame) -> pd.DataFrame:
        percentages = _resample_percentages(pattern_counts, n_resamples, seed)
        columns = [labels, [pattern_counts["n"].sum()] * len(labels)]
        for values in (percentages, percentages - percentages[:, :1]):
            columns += [values[0], *np.percentile(values[1:], [2.5, 97.5], axis=0)]
        return pd.DataFrame(dict(enumerate(columns)))

    return patterns.groupBy().applyInPandas(compute_intervals, _INTERVALS_SCHEMA)


def _resample_percentages(
    patterns: pd.DataFrame, n_resamples: int, seed: int
) -> np.ndarray:
    """Return a column of accuracy percentages per strategy: the observed row, then one row per resample."""
    hits = np.stack(patterns["hits"])
    counts = patterns["n"].to_numpy()
    # Input row order is nondeterministic, so sort to keep the draws reproducible.
    order = np.lexsort([counts, *hits.T])
    hits, counts, total = hits[order], counts[order], counts.sum()
    if not total:
        return np.full((1 + n_resamples, hits.shape[1]), np.nan)
    draws = np.random.default_rng(seed).multinomial(total, counts / total, n_resamples)
    return 100 * (np.vstack([counts, draws]) @ hits) / total


def _with_empty_row(counts: DataFrame, *columns: Sql) -> DataFrame:
    return union_by_name(
        [counts, counts.sparkSession.sql(f"SELECT {', '.join(['0L AS n', *columns])}")]
    )


def _count_locations_where(condition: Sql) -> Sql:
    return f"sum(if({condition}, n, 0))"


def _count_outcome(name: str) -> Sql:
    return _count_locations_where(f"outcome = '{name}'")


def _outcome_percentages() -> dict[str, Sql]:
    return {
        "pct_identified": percent(_count_outcome("correct"), "sum(n)"),
        "pct_misclassified": percent(_count_outcome("wrong"), "sum(n)"),
        "pct_missing": percent(_count_outcome("missing"), "sum(n)"),
    }


def _calls_per_100(cascade_calls: Sql) -> Sql:
    """Return SQL for calls per 100 locations.

    The value is null for the three-geocoder cascade; see :func:`compute_call_costs` for its breakdown.
    """
    cascade_rate = f"if(strategy = {quoted(TWO_GEOCODERS.label)}, {percent(cascade_calls, 'sum(n)')}, NULL)"
    return f"coalesce(100D * max(calls), {cascade_rate})"

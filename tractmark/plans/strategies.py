"""Strategies that resolve a location's candidates to a single result.

Each strategy is an aggregate over a location's rows, so any number of them can be computed in a
single pass over the comparison table, and none requires all of a location's rows in one task.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import ClassVar

from pyspark.sql import DataFrame

from tractmark.functions.basics import Sql, array, aliased_columns, struct, with_columns
from tractmark.functions.tiers import (
    ALL_RESULTS_RULES,
    NO_TIER,
    NOMINATIM_MATCH,
    STANDARD_RULES,
    TWO_GEOCODER_RULES,
    TierRules,
)
from tractmark.geocoders import ALL_GEOCODERS
from tractmark.operators.area_index import AreaIndex
from tractmark.operators.fusion import centroid
from tractmark.operators.geometric_median import group_medians, small_group_medians
from tractmark.plans.candidates import (
    find_large_response_groups,
    compute_large_response_spreads,
    small_response_spread_m,
)
from tractmark.plans.locations import with_location_class
from tractmark.sources.scratch import stage

_POSITION_COLUMNS = {"lat": "lat_gc", "lon": "long_gc", "tract_geoid": "tract_geoid"}


@dataclass(frozen=True)
class Strategy(ABC):
    """Base strategy. ``column`` holds the per-row input, then the aggregated struct with ``fields``."""

    column: str
    label: str
    # Geocoder calls per location, or None if the count depends on the responses.
    calls: int | None = field(default=None, kw_only=True)

    fields: ClassVar[tuple[str, ...]]

    @abstractmethod
    def offer(self) -> Sql:
        """Return SQL for a comparison row's input to the aggregate, which is null for ineligible rows."""

    def answer(self) -> Sql:
        """Return SQL that aggregates a location's :meth:`offer` values."""
        return f"min({self.column})"

    def settle(
        self,
        results: DataFrame,
        comparison: DataFrame,
        tracts: AreaIndex,
        long_replies: bool,
    ) -> DataFrame:
        """Post-process the aggregated results. No-op by default."""
        return results


@dataclass(frozen=True)
class BestTier(Strategy):
    """Select the candidate with the lowest tier among those that lie in a tract."""

    rules: TierRules

    fields = ("tier", "geocoder", *_POSITION_COLUMNS)

    def offer(self) -> Sql:
        tier = self.rules.tier()
        candidate = struct(tier=tier, geocoder="geocoder", **_POSITION_COLUMNS)
        return f"if(tract_geoid IS NOT NULL AND {tier} != {NO_TIER}, {candidate}, NULL)"


@dataclass(frozen=True)
class FirstResult(Strategy):
    """Select one geocoder's first result, regardless of confidence."""

    geocoder: str

    fields = ("postgis_rating", *_POSITION_COLUMNS)

    def offer(self) -> Sql:
        candidate = struct(
            result_id="result_id", postgis_rating="postgis_rating", **_POSITION_COLUMNS
        )
        return f"if(geocoder = '{self.geocoder}', {candidate}, NULL)"


@dataclass(frozen=True)
class Centroid(Strategy):
    """Use the centroid of the accepted points, unless their spread is ``max_spread_m`` or more."""

    accepts: Sql
    max_spread_m: float | None = None
    report_spread: bool = False

    fields = ("n_pts", "spread_m", *_POSITION_COLUMNS)

    @property
    def needs_spread(self) -> bool:
        return self.report_spread or self.max_spread_m is not None

    def points(self, comparison: DataFrame) -> DataFrame:
        return comparison.filter(f"NOT failure AND {self.accepts}")

    def offer(self) -> Sql:
        return f"if(NOT failure AND {self.accepts}, {struct(lat='lat_gc', lon='long_gc')}, NULL)"

    def answer(self) -> Sql:
        lat = f"{self.column}.lat"
        lon = f"{self.column}.lon"
        spread_m = (
            small_response_spread_m(lat, lon) if self.needs_spread else "double(NULL)"
        )
        return struct(
            n_pts=f"count({lat})", spread_m=spread_m, centre=centroid(lat, lon)
        )

    def settle(
        self,
        results: DataFrame,
        comparison: DataFrame,
        tracts: AreaIndex,
        long_replies: bool,
    ) -> DataFrame:
        columns = results.columns
        result_column = self.column
        spread_m = f"{result_column}.spread_m"
        centroid_expr = f"{result_column}.centre"
        if long_replies and self.needs_spread:
            exact_spreads = compute_large_response_spreads(
                self.points(comparison), ["location_id"]
            )
            results = results.join(exact_spreads, "location_id", "left")
            spread_m = f"coalesce(long_spread_m, {spread_m})"
        if self.max_spread_m is not None:
            centroid_expr = (
                f"if({spread_m} < {self.max_spread_m}D, {centroid_expr}, NULL)"
            )
        results = with_columns(results, _centre=centroid_expr)
        results = tracts.first_holding(results, "_centre.lat", "_centre.lon", "_tract")
        result_expr = struct(
            n_pts=f"{result_column}.n_pts",
            spread_m=spread_m,
            lat="_centre.lat",
            lon="_centre.lon",
            tract_geoid="_tract",
        )
        return with_columns(results, **{result_column: result_expr}).selectExpr(
            *columns
        )


BEST_AVAILABLE = BestTier("best", "Best Available", STANDARD_RULES)
TWO_GEOCODERS = BestTier(
    "best_of_two", "Best Available (No Nominatim)", TWO_GEOCODER_RULES
)
ALL_ACCEPTABLE = Centroid(
    "all_acceptable",
    "All Acceptable",
    f"{ALL_RESULTS_RULES.tier()} <= {NOMINATIM_MATCH}",
    calls=3,
)
ACCEPTABLE_SINGLETONS = Centroid(
    "singletons",
    "All Acceptable Singletons",
    f"{STANDARD_RULES.tier()} <= {NOMINATIM_MATCH}",
    calls=3,
)
POSTGIS_ONLY = FirstResult("postgis_only", "PostGIS Only", "postgis", calls=1)
DEGAUSS_ONLY = Centroid(
    "degauss_only", "Degauss Only", "geocoder = 'degauss'", max_spread_m=100, calls=1
)

CASCADES = (BEST_AVAILABLE, TWO_GEOCODERS)
STRATEGIES = (
    *CASCADES,
    ALL_ACCEPTABLE,
    ACCEPTABLE_SINGLETONS,
    POSTGIS_ONLY,
    DEGAUSS_ONLY,
)


def outcome(tract_geoid: Sql) -> Sql:
    """Return SQL that classifies the selected tract by comparing it with ``tract_geoid_true``."""
    return f"""CASE
        WHEN {tract_geoid} IS NULL THEN 'missing'
        WHEN tract_geoid_true IS NULL THEN 'unknown'
        WHEN {tract_geoid} = tract_geoid_true THEN 'correct'
        ELSE 'wrong'
    END"""


def resolve_all(
    comparison: DataFrame,
    strategies: Sequence[Strategy],
    tracts: AreaIndex,
    long_replies: bool = True,
    passthrough_columns: Sequence[str] = ("tract_geoid_true", "loc_class"),
) -> DataFrame:
    """Return one row per location, with one result column per strategy.

    ``passthrough_columns`` lists location-level columns to keep if present in the comparison.
    """
    passthrough_columns = [
        name for name in passthrough_columns if name in comparison.columns
    ]
    if long_replies:
        # Materialize the comparison, since computing spreads for large responses rescans it.
        comparison = stage(comparison.drop("location_source_value"))
    strategy_aggs = {strategy.column: strategy.answer() for strategy in strategies}
    results = (
        with_columns(
            comparison, **{strategy.column: strategy.offer() for strategy in strategies}
        )
        .groupBy("location_id", *passthrough_columns)
        .agg(
            *aliased_columns(
                n_candidates_in_tracts="count(tract_geoid)", **strategy_aggs
            )
        )
    )
    for strategy in strategies:
        results = strategy.settle(results, comparison, tracts, long_replies)
    return results


def resolve(
    comparison: DataFrame,
    strategy: Strategy,
    tracts: AreaIndex,
    long_replies: bool = True,
) -> DataFrame:
    """Return one row per location with the strategy's flattened result and its ``outcome``."""
    if isinstance(strategy, Centroid):
        strategy = replace(strategy, report_spread=True)
    return resolve_all(comparison, [strategy], tracts, long_replies).selectExpr(
        "location_id",
        *(f"{strategy.column}.{name}" for name in strategy.fields),
        "tract_geoid_true",
        f"{outcome(f'{strategy.column}.tract_geoid')} AS outcome",
    )


def select_best_candidate(
    candidates: DataFrame, rules: TierRules = STANDARD_RULES
) -> DataFrame:
    """Select each location's best single-result response. Candidates need tracts but no ground truth.

    ``n_geocoders`` counts the geocoders that have a row for the location.
    """
    tier_strategy = BestTier("offer", "", replace(rules, single_results_only=False))
    counts = {name: f"count_if(geocoder = '{name}')" for name in ALL_GEOCODERS}
    singleton_candidates = array(
        f"if({count} = 1, min(offer) FILTER (WHERE geocoder = '{name}'), NULL)"
        for name, count in counts.items()
    )
    geocoder_count_expr = " + ".join(f"int({count} > 0)" for count in counts.values())
    return (
        with_columns(candidates, offer=tier_strategy.offer())
        .groupBy("location_id")
        .agg(
            *aliased_columns(
                n_geocoders=geocoder_count_expr,
                best=f"array_min({singleton_candidates})",
            )
        )
        .select("location_id", "n_geocoders", "best.*")
    )


def resolved_addresses(
    locations: DataFrame,
    best_candidates: DataFrame,
    ruca_index: AreaIndex,
    tribal_index: AreaIndex,
) -> DataFrame:
    """Left join locations to :func:`select_best_candidate` output and classify by the selected point."""
    joined = locations.select("location_id", "state_abbr").join(
        best_candidates, "location_id", "left"
    )
    class_exprs = {
        name: f"if(tier IS NULL, NULL, {name})"
        for name in ("ruca", "tribal", "loc_class")
    }
    classified = with_location_class(joined, ruca_index, tribal_index, "lat", "lon")
    return classified.select(
        "location_id", *BestTier.fields, *aliased_columns(**class_exprs)
    )


def compute_geometric_medians(
    comparison: DataFrame, long_replies: bool = True
) -> DataFrame:
    """The geometric median of the points whose centroid the "All Acceptable" strategy takes."""
    keys = ["location_id"]
    points = ALL_ACCEPTABLE.points(comparison).select(
        *keys, "result_id", "lat_gc", "long_gc"
    )
    if not long_replies:
        return small_group_medians(points, keys, "lat_gc", "long_gc")
    points = stage(points)
    large_group_keys = find_large_response_groups(points, keys)
    small_group_points, large_group_points = (
        points.join(large_group_keys, keys, how) for how in ("anti", "semi")
    )
    return small_group_medians(
        small_group_points, keys, "lat_gc", "long_gc"
    ).unionByName(group_medians(large_group_points, keys, "lat_gc", "long_gc"))

"""A study's input directory and the derived tables shared by most jobs."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tractmark.functions.basics import is_one_of
from tractmark.geocoders import ALL_GEOCODERS, GEOCODERS, get_geocoder
from tractmark.plans.candidates import (
    has_large_responses,
    normalize,
    with_tract,
    exclude_zip_matches,
)
from tractmark.plans.comparison import (
    COLUMNS,
    build_ground_truth,
    extract_candidates,
    build_comparison,
    extract_ground_truth,
)
from tractmark.plans.layers import LayerIndexes
from tractmark.plans.locations import with_location_class, with_state_check
from tractmark.plans.strategies import (
    Strategy,
    select_best_candidate,
    resolve,
    resolved_addresses,
)
from tractmark.sources.inputs import InputFolder

# Upstream tables of the comparison.
INPUT_TABLE_NAMES = (
    "locations",
    *(geocoder.table for geocoder in GEOCODERS.values()),
    "census_areas",
    "tribal_areas",
    "ruca_sheet",
)


class Study:
    """Applies this package's transformations to the tables in one input directory.

    Spatial lookups are the expensive part of a comparison, and Catalyst cannot prune a join whose
    columns are unused. Jobs therefore opt in to each: ``check`` (state check), ``tracts``, ``classes``.

    If the directory contains a stored ``comparison``, reports use it, including any refreshes. The
    geocoder source tables are then optional, but take precedence if they have changed since it was
    written. Pass ``comparison`` to use one stored elsewhere, and ``overrides`` to map input tables
    to Parquet paths outside the directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        geocoders: Sequence[str] = ALL_GEOCODERS,
        comparison: DataFrame | None = None,
        overrides: Mapping[str, list[str]] | None = None,
    ):
        self._given = comparison
        self.inputs = InputFolder(spark, input_dir, overrides)
        self.layers = LayerIndexes(self.inputs)
        self.geocoders = geocoders

    @cached_property
    def locations(self) -> DataFrame:
        return self.inputs.read("locations")

    @cached_property
    def candidates(self) -> DataFrame:
        tables = {name: get_geocoder(name).table for name in self.geocoders}
        return normalize(
            {name: self.inputs.read(table) for name, table in tables.items()}
        )

    @cached_property
    def current_candidates(self) -> DataFrame:
        """Candidates from the stored comparison, falling back to the geocoder source tables."""
        return (
            self.candidates
            if self._stored is None
            else extract_candidates(self.comparison())
        )

    def results(self, geocoder: str) -> DataFrame:
        """Return a geocoder's source table, falling back to its candidates in the stored comparison."""
        table = get_geocoder(geocoder).table
        if self.inputs.has(table):
            return self.inputs.read(table)
        return self.current_candidates.filter(is_one_of("geocoder", [geocoder]))

    @cached_property
    def long_replies(self) -> bool:
        """Whether plans must handle skew from a location with very many candidates; computed once."""
        return (
            self.long_first_replies
            if self._stored is None
            else has_large_responses(self._stored)
        )

    @cached_property
    def long_first_replies(self) -> bool:
        """Whether the geocoder source tables have large responses, ignoring any stored comparison."""
        return has_large_responses(self.candidates)

    @cached_property
    def _stored(self) -> DataFrame | None:
        return (
            self.inputs.derived("comparison", INPUT_TABLE_NAMES)
            if self._given is None
            else self._given
        )

    def enrich(
        self,
        locations: DataFrame,
        check: bool = False,
        tracts: bool = False,
        classes: bool = False,
    ) -> DataFrame:
        """Enrich ``locations`` with boundary layer lookups on their ground-truth coordinates."""
        layer_flags = {
            "states": check,
            "tracts": tracts,
            "commuting": classes,
            "tribal": classes,
        }
        self.layers.prepare(
            *(name for name, is_requested in layer_flags.items() if is_requested)
        )
        if check:
            locations = with_state_check(locations, self.layers.states)
        if tracts:
            locations = self.layers.tracts.first_holding(
                locations, "latitude", "longitude", "tract_geoid"
            )
        if classes:
            locations = with_location_class(
                locations, self.layers.commuting, self.layers.tribal
            )
        return locations

    def trusted_truth(self, tracts: bool = False, classes: bool = False) -> DataFrame:
        """Return the locations that pass the state check, using the comparison's column names."""
        if self._stored is not None:
            ground_truth = extract_ground_truth(
                self._stored.filter("NOT input_qc_fail"), addresses=True
            )
            return ground_truth.drop(*_get_unrequested_columns(True, tracts, classes))
        enriched = self.enrich(
            self.locations, check=True, tracts=tracts, classes=classes
        )
        return build_ground_truth(enriched.filter("NOT qc_fail"))

    def comparison(
        self, check: bool = False, tracts: bool = False, classes: bool = False
    ) -> DataFrame:
        """Compare each location that has a latitude with all of its candidates."""
        if self._stored is None:
            return self.fresh_comparison(check, tracts, classes)
        filtered = self._stored.filter(is_one_of("geocoder", self.geocoders))
        return filtered.select(*COLUMNS).drop(
            *_get_unrequested_columns(check, tracts, classes)
        )

    def fresh_comparison(
        self, check: bool = False, tracts: bool = False, classes: bool = False
    ) -> DataFrame:
        """Build the comparison from the locations and geocoder source tables, ignoring any stored one."""
        ground_truth = build_ground_truth(
            self.enrich(self.locations, check, tracts, classes)
        )
        return self._compare(ground_truth, self.candidates, tracts)

    def exploration(self, tracts: bool = False, classes: bool = False) -> DataFrame:
        """Build a stricter comparison that excludes state check failures and ZIP-level matches."""
        ground_truth = self.trusted_truth(tracts, classes)
        if self._stored is None:
            return self._compare(
                ground_truth, exclude_zip_matches(self.candidates), tracts
            )
        candidates = exclude_zip_matches(
            extract_candidates(self.comparison(tracts=tracts))
        )
        return build_comparison(
            ground_truth,
            candidates,
            None,
            self.geocoders,
            self.long_replies,
            bucketed=True,
        )

    def resolve(self, strategy: Strategy) -> DataFrame:
        """Return a strategy's geocode and outcome for each location in :meth:`exploration`."""
        return resolve(
            self.exploration(tracts=True),
            strategy,
            self.layers.tracts,
            self.long_replies,
        )

    def resolved_addresses(self) -> DataFrame:
        """Return each location's best geocode with its tract and class, without using ground truth."""
        layers = self.layers
        layers.prepare("tracts", "commuting", "tribal")
        best_candidates = select_best_candidate(
            with_tract(self.candidates, layers.tracts)
        )
        return resolved_addresses(
            self.locations, best_candidates, layers.commuting, layers.tribal
        )

    def _compare(
        self, ground_truth: DataFrame, candidates: DataFrame, tracts: bool
    ) -> DataFrame:
        tract_index = self.layers.tracts if tracts else None
        return build_comparison(
            ground_truth,
            candidates,
            tract_index,
            self.geocoders,
            self.long_first_replies,
        )


def _get_unrequested_columns(check: bool, tracts: bool, classes: bool) -> list[str]:
    column_flags = {"input_qc_fail": check, "loc_class": classes}
    column_flags |= dict.fromkeys(
        ["tract_geoid", "tract_geoid_true", "gc_tract_correct"], tracts
    )
    return [column for column, is_requested in column_flags.items() if not is_requested]

"""Persisted evaluation stages, from class and tract lookups to the best geocode per location."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tractmark.concurrency import run_concurrently
from tractmark.functions.basics import aliased_columns, quoted
from tractmark.functions.geometry import is_point
from tractmark.geocoders import ALL_GEOCODERS, GEOCODERS
from tractmark.operators.joins import assert_unique, union_by_name
from tractmark.plans.candidates import has_large_responses, with_tract
from tractmark.plans.comparison import (
    build_ground_truth,
    best_available,
    centroid_table,
    build_comparison,
    with_point_geometries,
)
from tractmark.plans.study import INPUT_TABLE_NAMES, Study
from tractmark.schemas import CANDIDATE_KEY, INPUT_SCHEMAS
from tractmark.sources.lineage import Source
from tractmark.sources.store import TableStore

REFERENCE_SOURCE = "reference"
TRACT_TABLES = {
    source: f"{source}_census" for source in (REFERENCE_SOURCE, *ALL_GEOCODERS)
}


def class_table(study: Study) -> DataFrame:
    """Return each location's class and the attributes it is derived from."""
    class_columns = [
        "state_territory",
        "ruca",
        "ruca_urban",
        "ruca_desc",
        "tribal",
        "loc_class",
    ]
    return study.enrich(study.locations, classes=True).select(
        "location_id", *class_columns
    )


def tract_table(study: Study, source: str) -> DataFrame:
    """Return the tract of each reference point (``result_id`` 0) or each of a geocoder's candidates."""
    if source == REFERENCE_SOURCE:
        located = study.enrich(study.locations, tracts=True).selectExpr(
            "*", "0 AS result_id"
        )
    else:
        located = with_tract(
            study.candidates.filter(f"geocoder = '{source}'"), study.layers.tracts
        )
    return located.select(
        *aliased_columns(source=quoted(source)),
        "location_id",
        "result_id",
        "tract_geoid",
    )


def find_points_without_tract(study: Study) -> DataFrame:
    """Return points (``lat``, ``lon``) from any :func:`tract_table` source that are outside all tracts."""
    reference_columns = aliased_columns(
        source=quoted(REFERENCE_SOURCE), result_id="0", lat="latitude", lon="longitude"
    )
    candidate_columns = aliased_columns(
        source="geocoder", result_id="result_id", lat="lat_gc", lon="long_gc"
    )
    point_dfs = [
        study.locations.select("location_id", *reference_columns),
        study.candidates.select("location_id", *candidate_columns),
    ]
    points = union_by_name(point_dfs).filter(is_point("lat", "lon"))
    located = study.layers.tracts.first_holding(points, "lat", "lon", "tract_geoid")
    return located.filter("tract_geoid IS NULL").select(
        "source", "location_id", "result_id", "lat", "lon"
    )


class StageTables:
    """Manages a study's stage tables in a table store.

    Each table records lineage for every input and upstream stage it was built from. A complete
    table is reused even if those inputs have been deleted, and a changed input invalidates only
    its downstream tables. The comparison and best-available tables are bucketed by location.
    """

    def __init__(self, study: Study, store: TableStore):
        self.study, self.store = study, store

    def inputs(self) -> list[Source]:
        """Return the comparison's input sources that currently exist."""
        return self.study.inputs.sources(*INPUT_TABLE_NAMES)

    def write_comparison(self) -> DataFrame:
        """Build the comparison in a single pass over the inputs and overwrite the stored table."""
        # The tract lookup does not fan out rows, so duplicate keys can only come from the input.
        assert_unique(self.study.candidates, CANDIDATE_KEY)
        df = with_point_geometries(
            self.study.fresh_comparison(check=True, tracts=True, classes=True)
        )
        return self.store.write(
            "comparison", df, built_from=self.inputs(), bucket_by=self._bucket_key()
        )

    def update_comparison(
        self, df: DataFrame, extra_sources: Sequence[Source] = ()
    ) -> DataFrame:
        """Overwrite the comparison with ``df``, which is derived from it and inherits its input lineage."""
        comparison_store = self._comparison_store()
        inherited_inputs = INPUT_SCHEMAS.keys() - {
            source.name for source in extra_sources
        }
        lineage = comparison_store.lineage("comparison")
        sources = [
            Source.known_by(name, fingerprint)
            for name in inherited_inputs
            for fingerprint in lineage.get(name, ())
        ]
        bucket_key = self._bucket_key(comparison_store.read("comparison"))
        return self.store.write(
            "comparison",
            df,
            built_from=[*sources, *extra_sources],
            bucket_by=bucket_key,
        )

    def comparison(self) -> DataFrame:
        """Read the comparison from the store, else the input folder, building it if neither is current."""
        return self._comparison_store().read("comparison")

    def write_best_available(self, df: DataFrame | None = None) -> DataFrame:
        """Overwrite the best-available table with ``df``, or recompute it from the stored comparison."""
        comparison_store = self._comparison_store()
        df = best_available(comparison_store.read("comparison")) if df is None else df
        sources = [comparison_store.as_source("comparison")]
        return self.store.write(
            "best_available", df, built_from=sources, bucket_by="location_id"
        )

    def best_available(self) -> DataFrame:
        """Read the best-available table, building it first if it is missing or stale."""
        if self.store.is_current(
            "best_available", [self._comparison_store().as_source("comparison")]
        ):
            return self.store.read("best_available")
        return self.write_best_available()

    def centroid(self) -> DataFrame:
        """Read the centroid table, building it first if it is missing or stale."""
        best_geocodes = self.best_available()
        layers = self.study.layers
        sources = [self.store.as_source("best_available")]
        return self.store.ensure(
            "centroid", sources, lambda: centroid_table(best_geocodes, layers.tracts)
        )

    def rebuild(self) -> dict[str, DataFrame]:
        """Rebuild missing or stale stages from their upstream tables, in dependency order."""
        study, store = self.study, self.store
        study.inputs.check(*INPUT_TABLE_NAMES)

        def make_lookup_task(
            name: str, build: Callable[[], DataFrame], *input_tables: str
        ) -> dict[str, Callable]:
            return {
                name: partial(
                    store.ensure,
                    name,
                    study.inputs.sources("census_areas", *input_tables),
                    build,
                )
            }

        lookup_tasks = make_lookup_task(
            "loc_class",
            partial(class_table, study),
            "locations",
            "tribal_areas",
            "ruca_sheet",
        )
        for source, name in TRACT_TABLES.items():
            points_table = (
                "locations" if source == REFERENCE_SOURCE else GEOCODERS[source].table
            )
            lookup_tasks |= make_lookup_task(
                name, partial(tract_table, study, source), points_table
            )
        tables = run_concurrently(store.spark, lookup_tasks)
        sources = [*self.inputs(), *map(store.as_source, lookup_tasks)]
        join_stages = partial(self._join_stages, tables)
        tables["comparison"] = store.ensure(
            "comparison", sources, join_stages, bucket_by=self._bucket_key()
        )
        return tables | {
            "best_available": self.best_available(),
            "centroid": self.centroid(),
        }

    def _comparison_store(self) -> TableStore:
        for store in (self.store, self.study.inputs.written):
            if store.is_current("comparison", self.inputs()):
                return store
        self.write_comparison()
        return self.store

    def _bucket_key(self, stored_comparison: DataFrame | None = None) -> str | None:
        """Return the bucketing column, or None if skew in candidates per location could overload a task."""
        is_skewed = (
            self.study.long_first_replies
            if stored_comparison is None
            else has_large_responses(stored_comparison)
        )
        return None if is_skewed else "location_id"

    def _join_stages(self, tables: dict[str, DataFrame]) -> DataFrame:
        study = self.study
        tracts = union_by_name(tables[TRACT_TABLES[name]] for name in ALL_GEOCODERS)
        tracts = tracts.withColumnRenamed("source", "geocoder")
        assert_unique(tracts, CANDIDATE_KEY)
        reference_tracts = tables[TRACT_TABLES[REFERENCE_SOURCE]].select(
            "location_id", "tract_geoid"
        )
        ground_truth = build_ground_truth(
            study.enrich(study.locations, check=True)
            .join(tables["loc_class"].select("location_id", "loc_class"), "location_id")
            .join(reference_tracts, "location_id")
        )
        candidates = study.candidates.join(tracts, CANDIDATE_KEY)
        return with_point_geometries(
            build_comparison(
                ground_truth, candidates, long_replies=study.long_first_replies
            )
        )

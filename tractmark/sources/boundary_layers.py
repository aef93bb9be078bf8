"""National boundary layers, partitioned by layer and state to enable partition pruning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractmark.functions.basics import is_one_of, aliased_columns
from tractmark.functions.classes import STATES_AND_DC
from tractmark.functions.geometry import antimeridian_crossings, hole_count, vertices
from tractmark.sources.store import TableStore

TABLE_NAME = "boundary_layers"

# Predicates selecting the rows to publish for each layer. Commuting codes exist only for the states,
# DC and Puerto Rico, and state FIPS 74 (the minor outlying islands) has no tracts.
COVERAGE_FILTERS = {
    "state": "true",
    "state_cb": "true",
    "county": "true",
    "tract_2010": is_one_of("stusps", [*STATES_AND_DC, "PR"]),
    "tract_2020": "state_fips != '74'",
}


def publish_layers(areas: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the stored layers, partitioned by layer and state, and read them back."""
    coverage_filter = " OR ".join(
        f"(layer = '{layer}' AND {predicate})"
        for layer, predicate in COVERAGE_FILTERS.items()
    )
    partition_cols = ["layer", "state_fips"]
    return store.write(
        TABLE_NAME,
        areas.filter(coverage_filter).hint("rebalance", *partition_cols),
        partition_cols,
    )


def load_layer(
    store: TableStore, layer: str, state_fips: Sequence[str] | None = None
) -> DataFrame:
    """Load a published layer, optionally filtered by state. Other partitions are pruned."""
    areas = store.read(TABLE_NAME).filter(F.col("layer") == layer)
    return (
        areas
        if state_fips is None
        else areas.filter(F.col("state_fips").isin(*state_fips))
    )


def build_layer_inventory(areas: DataFrame) -> DataFrame:
    """Compute geometry statistics by layer and state, for comparing published versions."""
    crosses_antimeridian = (
        f"exists(flatten(geometry), ring -> {antimeridian_crossings('ring')} > 0)"
    )
    metrics = aliased_columns(
        n_areas="count(*)",
        n_polygons="sum(size(geometry))",
        n_holes=f"sum({hole_count('geometry')})",
        n_vertices=f"sum(size({vertices('geometry')}))",
        n_crossing=f"count_if({crosses_antimeridian})",
        min_lat=f"min(array_min({vertices('geometry')}.lat))",
        max_lat=f"max(array_max({vertices('geometry')}.lat))",
    )
    return areas.groupBy("layer", "state_fips").agg(*metrics)

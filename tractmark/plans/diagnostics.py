"""Diagnose where and why geocodes are assigned to the wrong tract, and the effect on downstream counts."""

from itertools import combinations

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
from tractmark.functions.geometry import distance_m, vertices
from tractmark.functions.tiers import NO_TIER
from tractmark.geocoders import ALL_GEOCODERS
from tractmark.operators.area_index import GEOMETRY_ERROR_SQL, AreaIndex
from tractmark.operators.edges import with_border_distance
from tractmark.operators.graph import path_lengths
from tractmark.operators.joins import with_group_aggregates
from tractmark.operators.quantiles import MEDIAN, summarize
from tractmark.sources.scratch import stage

# Geocoders agree if the distance between their points is below this threshold.
AGREEMENT_THRESHOLD_M = 100
# A ground truth point is suspect if all geocoders agree and each is at least this far from it.
SUSPECT_TRUTH_THRESHOLD_M = 1000
BORDER_BANDS_M = (0, 10, 30, 100, 300, 1000, 3000)
# Tracts that are at least this many hops apart, or disconnected, are reported in one bucket.
FAR_HOPS_THRESHOLD = 6


def compute_geocoder_agreement(comparison: DataFrame) -> DataFrame:
    """Summarize the distance between each geocoder pair's single results and their accuracy when they agree."""
    pair_structs = array(
        struct(
            geocoder_a=quoted(a),
            geocoder_b=quoted(b),
            gap_m=_geocoder_distance_m(a, b),
            same_tract=f"{a}.tract_geoid = {b}.tract_geoid",
            is_correct=f"{a}.gc_tract_correct",
        )
        for a, b in combinations(sorted(ALL_GEOCODERS), 2)
    )
    single_results = _pivot_single_results(
        comparison, "tract_geoid", "gc_tract_correct"
    )
    pair_distances = single_results.selectExpr(f"inline({pair_structs})").filter(
        "gap_m IS NOT NULL"
    )
    metrics = {
        "n_locations": "count(*)",
        "median_gap_m": MEDIAN,
        "n_within_100m": f"count_if(gap_m < {AGREEMENT_THRESHOLD_M})",
        "n_same_tract": "count_if(same_tract)",
        "n_same_and_correct": "count_if(same_tract AND is_correct)",
        "n_same_and_wrong": "count_if(same_tract AND NOT is_correct)",
    }
    return summarize(pair_distances, ["geocoder_a", "geocoder_b"], "gap_m", metrics)


def find_suspect_ground_truth(comparison: DataFrame) -> DataFrame:
    """Find locations where all geocoders agree with each other but are far from the ground truth point."""
    metrics = aliased_columns(
        spread_m=f"array_max({array(_geocoder_distance_m(a, b) for a, b in combinations(ALL_GEOCODERS, 2))})",
        least_error_m=f"array_min({array(f'{name}.gc_diff_m' for name in ALL_GEOCODERS)})",
    )
    return (
        _pivot_single_results(comparison, "gc_diff_m", "lat_input", "long_input")
        .filter(" AND ".join(f"{name}.gc_diff_m IS NOT NULL" for name in ALL_GEOCODERS))
        .select("location_id", "postgis.lat_input", "postgis.long_input", *metrics)
        .filter(
            f"spread_m < {AGREEMENT_THRESHOLD_M} AND least_error_m >= {SUSPECT_TRUTH_THRESHOLD_M}"
        )
    )


def compute_class_confusion(points: DataFrame, resolved: DataFrame) -> DataFrame:
    """Compute the confusion matrix of true versus geocoded class for locations that passed QC."""
    classes = aliased_columns(
        true_class="coalesce(true_class, 'none')",
        geocoded_class="if(tier IS NULL, 'unresolved', coalesce(loc_class, 'none'))",
    )
    pct_expr = percent("n_locations", "sum(n_locations) OVER (PARTITION BY true_class)")
    return (
        points.selectExpr("location_id", "loc_class AS true_class")
        .join(resolved, "location_id")
        .groupBy(*classes)
        .agg(*aliased_columns(n_locations="count(*)"))
        .transform(with_columns, pct_of_true_class=pct_expr)
    )


def compute_tract_count_bias(resolved: DataFrame, tract_areas: DataFrame) -> DataFrame:
    """Compare the true and assigned address counts for every tract."""
    tract_structs = array(
        [
            struct(geoid="tract_geoid_true", is_home="true"),
            struct(geoid="tract_geoid", is_home="false"),
        ]
    )
    conditions = {
        "n_true": "is_home",
        "n_assigned": "NOT is_home",
        "n_kept": "is_home AND outcome = 'correct'",
        "n_lost": "is_home AND outcome = 'wrong'",
        "n_missing": "is_home AND outcome = 'missing'",
        "n_gained": "NOT is_home AND outcome != 'correct'",
    }
    tract_counts = (
        resolved.selectExpr("outcome", f"inline({tract_structs})")
        .groupBy("geoid")
        .agg(
            *aliased_columns(
                **{
                    name: f"count_if({condition})"
                    for name, condition in conditions.items()
                }
            )
        )
    )
    zero_filled_cols = aliased_columns(
        **{name: f"coalesce({name}, 0)" for name in conditions}
    )
    return (
        tract_areas.select("geoid")
        .join(tract_counts, "geoid", "left")
        .select("geoid", *zero_filled_cols)
    )


def compute_border_risk(comparison: DataFrame, tract_areas: DataFrame) -> DataFrame:
    """Compute the tract error rate by distance from the ground truth point to its tract border."""
    correctness_flags = {
        name: f"bool_or(gc_tract_correct) FILTER (WHERE geocoder = '{name}')"
        for name in ALL_GEOCODERS
    }
    locations = (
        comparison.filter("result_count = 1 AND gc_tract_correct IS NOT NULL")
        .groupBy("location_id", "lat_input", "long_input", "tract_geoid_true")
        .agg(*aliased_columns(**correctness_flags))
    )
    band_cases = " ".join(
        f"WHEN border_m >= {start} THEN {start}" for start in reversed(BORDER_BANDS_M)
    )
    geocoder_structs = array(
        struct(geocoder=quoted(name), is_correct=name) for name in ALL_GEOCODERS
    )
    return (
        with_border_distance(
            locations, "lat_input", "long_input", "tract_geoid_true", tract_areas
        )
        .selectExpr(f"inline({geocoder_structs})", f"CASE {band_cases} END AS from_m")
        .filter("is_correct IS NOT NULL")
        .groupBy("geocoder", "from_m")
        .agg(
            *aliased_columns(
                n="count(*)",
                n_wrong="count_if(NOT is_correct)",
                pct_wrong=percent("n_wrong", "n"),
            )
        )
    )


def get_largest_errors_per_tract(best_results: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` accepted geocodes with the largest errors in each ground truth tract.

    Spark applies the rank limit within each task first, so skewed tracts stay cheap.
    """
    rank_expr = "row_number() OVER (PARTITION BY tract_geoid_true ORDER BY error_m DESC, location_id)"
    detail_cols = [
        "location_id",
        "location_source_value",
        "geocoder",
        "tier",
        "tract_geoid",
        "error_m",
    ]
    return (
        with_columns(
            best_results.filter(f"tier != {NO_TIER}"), error_m="floor(gc_diff_m)"
        )
        .selectExpr("tract_geoid_true", f"{rank_expr} AS place", *detail_cols)
        .filter(f"place <= {top_n}")
    )


def build_tract_adjacency(tract_areas: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` between tracts that share a vertex."""
    tract_vertices = tract_areas.selectExpr(
        "geoid AS a", f"inline({vertices('geometry')})"
    )
    tract_pairs = tract_vertices.join(
        tract_vertices.withColumnRenamed("a", "b"), ["lon", "lat"]
    )
    return tract_pairs.filter("a < b").select("a", "b")


def compute_tract_hops(comparison: DataFrame, tract_areas: DataFrame) -> DataFrame:
    """Compute each geocoder's distribution of hop counts between candidate and ground truth tracts."""
    pair_counts = stage(
        comparison.filter("gc_tract_correct IS NOT NULL")
        .groupBy(
            "geocoder",
            *aliased_columns(source="tract_geoid_true", target="tract_geoid"),
        )
        .count()
    )
    mismatched_pairs = (
        pair_counts.filter("source != target").select("source", "target").distinct()
    )
    lengths = path_lengths(
        mismatched_pairs, build_tract_adjacency(tract_areas), FAR_HOPS_THRESHOLD - 1
    )
    pct_expr = percent("n_candidates", "sum(n_candidates) OVER (PARTITION BY geocoder)")
    return (
        pair_counts.join(lengths, ["source", "target"], "left")
        .groupBy(
            "geocoder",
            *aliased_columns(
                hops=f"if(source = target, 0, coalesce(steps, {FAR_HOPS_THRESHOLD}))"
            ),
        )
        .agg(*aliased_columns(n_candidates="sum(count)"))
        .transform(with_columns, pct=pct_expr)
    )


def count_locations_per_overlap_group(
    groups: DataFrame, locations: DataFrame, tribal_index: AreaIndex
) -> DataFrame:
    """Return each tribal area with its overlap group and the number of locations in that group.

    Areas containing the same point overlap, so any one of them identifies the point's unique group.
    """
    area_counts = (
        tribal_index.first_holding(locations, "latitude", "longitude", "area_id")
        .groupBy("area_id")
        .count()
    )
    group_counts = with_group_aggregates(
        stage(groups.join(area_counts, "area_id", "left")),
        ["component"],
        "area_id",
        n_locations="coalesce(sum(count), 0)",
    )
    return group_counts.selectExpr(
        "area_id", "component group_id", "component_size n_areas", "n_locations"
    )


def compute_filing_impact(
    filed_areas: DataFrame, locations: DataFrame, tribal_index: AreaIndex
) -> DataFrame:
    """Count the locations in each newly filed area, and how many of them are not already on tribal land.

    Geometries are deduplicated before indexing and counting. Invalid geometries get null counts
    and an error in ``problem``.
    """
    filed_areas = with_columns(
        filed_areas, shape="sha2(string(geometry), 256)", problem=GEOMETRY_ERROR_SQL
    )
    filed_index = AreaIndex.build(
        filed_areas.filter("problem IS NULL").dropDuplicates(["shape"]), "shape"
    )
    matched_locations = filed_index.all_holding(
        locations, "latitude", "longitude", "shapes"
    ).filter("size(shapes) > 0")
    counts = stage(
        tribal_index.first_holding(
            matched_locations, "latitude", "longitude", "area_id"
        )
        .selectExpr("area_id", "explode(shapes) AS shape")
        .groupBy("shape")
        .agg(
            *aliased_columns(
                n_locations="count(*)", n_newly_tribal="count_if(area_id IS NULL)"
            )
        )
    )
    metrics = aliased_columns(
        **{
            name: f"if(problem IS NULL, zeroifnull({name}), NULL)"
            for name in counts.columns[1:]
        }
    )
    return filed_areas.join(counts, "shape", "left").select(
        "stem", "record_no", "name", *metrics, "problem"
    )


def _pivot_single_results(comparison: DataFrame, *detail_cols: str) -> DataFrame:
    """Pivot single results to one row per location, with a struct of point and ``detail_cols`` per geocoder."""
    result_expr = f"max(struct(lat_gc, long_gc, {', '.join(detail_cols)}))"
    pivot_exprs = {
        name: f"{result_expr} FILTER (WHERE geocoder = '{name}')"
        for name in ALL_GEOCODERS
    }
    return (
        comparison.filter("result_count = 1")
        .groupBy("location_id")
        .agg(*aliased_columns(**pivot_exprs))
    )


def _geocoder_distance_m(a: str, b: str) -> Sql:
    return distance_m(f"{a}.lat_gc", f"{a}.long_gc", f"{b}.lat_gc", f"{b}.long_gc")

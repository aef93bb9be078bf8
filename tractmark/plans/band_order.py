"""Learn the priority order of confidence bands from data instead of hard-coding it.

Both methods depend only on a location's profile: the band and correctness of each of its
single-result responses. Spark aggregates locations into these profiles. There are about fifty per
DeGAUSS match type, regardless of the number of locations.
"""

import pandas as pd
from pyspark.sql import DataFrame

from tractmark.functions.basics import Sql, array, aliased_columns, struct, with_columns
from tractmark.functions.tiers import confidence_band
from tractmark.geocoders import ALL_GEOCODERS

# Hold out one location in five from all training as the test set.
HOLDOUT_CONDITION = "location_id % 5 = 0"

_CASCADE_SCHEMA = (
    "step int, band string, n_resolved bigint, n_correct bigint, n_left bigint"
)


def rank_bands_by_mean_error(comparison: DataFrame) -> DataFrame:
    """Rank bands by mean training error and evaluate the ranking on the holdout set."""

    def sum_training(column: str) -> Sql:
        return f"sum(if(held_out, NULL, {column})) OVER (PARTITION BY band)"

    def count_selected(condition: Sql) -> Sql:
        return f"sum(if(held_out AND priority = first_choice AND {condition}, n, 0))"

    return (
        _build_band_profiles(comparison, "tract_geoid IS NOT NULL", HOLDOUT_CONDITION)
        .transform(
            with_columns, n_train=sum_training("n"), total_m=sum_training("total_m")
        )
        .where("band IS NOT NULL AND n_train > 0")
        .transform(with_columns, mean_error_m="total_m / n_train")
        .transform(
            with_columns, priority="dense_rank() OVER (ORDER BY mean_error_m, band)"
        )
        .transform(
            with_columns, first_choice="min(priority) OVER (PARTITION BY profile)"
        )
        .groupBy("band", "priority", "n_train", "mean_error_m")
        .agg(
            *aliased_columns(
                n_chosen=count_selected("true"),
                n_correct=count_selected("is_correct"),
                n_wrong=count_selected("NOT is_correct"),
            )
        )
    )


def build_greedy_cascade(comparison: DataFrame) -> DataFrame:
    """Build a cascade by repeatedly selecting the most accurate band for the unresolved locations."""
    profiles = _build_band_profiles(comparison, "gc_tract_correct IS NOT NULL", "false")
    options = profiles.selectExpr(
        "profile", "band", "n", "if(is_correct, n, 0) AS n_correct"
    )
    return options.groupBy().applyInPandas(_compute_greedy_steps, _CASCADE_SCHEMA)


def _build_band_profiles(
    comparison: DataFrame, is_usable: Sql, is_holdout: Sql
) -> DataFrame:
    """Return one row per ``profile`` and geocoder; ``band`` is null if the geocoder has no usable result."""
    predicates = [
        f"result_count = 1 AND {is_usable} AND geocoder = '{name}'"
        for name in ALL_GEOCODERS
    ]
    option = struct(band=confidence_band(), is_correct="gc_tract_correct")
    options = array(
        f"max({option}) FILTER (WHERE {predicate})" for predicate in predicates
    )
    errors = array(
        f"max(gc_diff_m) FILTER (WHERE {predicate})" for predicate in predicates
    )
    totals = array(f"sum(errors[{i}])" for i in range(len(predicates)))
    return (
        comparison.groupBy("location_id")
        .agg(*aliased_columns(options=options, errors=errors))
        .groupBy("options", *aliased_columns(held_out=is_holdout))
        .agg(*aliased_columns(n="count(*)", totals=totals))
        .selectExpr(
            "to_json(options) profile",
            "held_out",
            "n",
            "inline(arrays_zip(options, totals))",
        )
        .selectExpr("profile", "held_out", "n", "options.*", "totals AS total_m")
    )


def _compute_greedy_steps(options: pd.DataFrame) -> pd.DataFrame:
    n_unresolved = options.drop_duplicates("profile")["n"].sum()
    options = options.dropna(subset="band")
    steps = []
    while len(options):
        bands = options.groupby("band", as_index=False)[["n", "n_correct"]].sum()
        bands["share"] = bands["n_correct"] / bands["n"]
        best = bands.sort_values(
            ["share", "n", "band"], ascending=[False, False, True]
        ).iloc[0]
        n_unresolved -= best["n"]
        steps.append(
            (len(steps) + 1, best["band"], best["n"], best["n_correct"], n_unresolved)
        )
        resolved_profiles = options.loc[options["band"] == best["band"], "profile"]
        options = options[~options["profile"].isin(resolved_profiles)]
    return pd.DataFrame(
        steps, columns=["step", "band", "n_resolved", "n_correct", "n_left"]
    )

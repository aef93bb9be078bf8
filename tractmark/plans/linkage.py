"""Quantify how geocoding errors bias a neighbourhood measure that is linked to addresses by tract."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tractmark.functions.basics import (
    Sql,
    array,
    aliased_columns,
    quoted,
    struct,
    with_columns,
)
from tractmark.functions.geometry import area_m2
from tractmark.operators.area_index import AreaIndex
from tractmark.operators.joins import broadcast_if_small, union_by_name
from tractmark.plans.strategies import Strategy
from tractmark.sources.scratch import stage

TRUE_POSITION_COLUMNS = ("lat_input", "long_input")


def compute_log_densities(tracts: DataFrame, populations: DataFrame) -> DataFrame:
    """Compute log10 population density (people per square kilometre) as each populated tract's ``measure``."""
    tract_areas = tracts.select(
        "geoid", *aliased_columns(km2=f"{area_m2('geometry')} / 1e6")
    )
    populated = populations.filter("population > 0").withColumnRenamed(
        "geoid10", "geoid"
    )
    return tract_areas.join(populated, "geoid").selectExpr(
        "geoid", "log10(try_divide(population, km2)) AS measure"
    )


def compute_measure_bias(
    strategy_results: DataFrame,
    strategies: Sequence[Strategy],
    tracts: AreaIndex,
    measures: DataFrame,
) -> DataFrame:
    """Compare the ``measure`` at each strategy's geocoded point with the value at the true position.

    ``strategy_results`` comes from ``resolve_all`` with :data:`TRUE_POSITION_COLUMNS`, and ``tracts`` labels
    must include ``geoid``. ``n_lost`` counts locations with a true measure but no linked one. ``slope`` comes
    from regressing the true measure on the linked one; it is the attenuation factor for a study's effect estimate.
    """
    measures = broadcast_if_small(stage(measures))

    def with_measure(df: DataFrame, lat: Sql, lon: Sql, output_col: str) -> DataFrame:
        with_tract = with_columns(
            tracts.first_holding(df, lat, lon, "_tract"), geoid="_tract.geoid"
        )
        return with_tract.join(measures, "geoid", "left").selectExpr(
            *df.columns, f"measure AS {output_col}"
        )

    strategy_points = array(
        struct(
            strategy=quoted(strategy.label),
            lat=f"{strategy.column}.lat",
            lon=f"{strategy.column}.lon",
        )
        for strategy in strategies
    )
    with_truth = with_measure(strategy_results, *TRUE_POSITION_COLUMNS, "truth").filter(
        "truth IS NOT NULL"
    )
    linked = with_measure(
        with_truth.selectExpr("truth", f"inline({strategy_points})"),
        "lat",
        "lon",
        "linked",
    )
    labels = array(quoted(strategy.label) for strategy in strategies)
    strategy_placeholders = strategy_results.sparkSession.sql(
        f"SELECT explode({labels}) AS strategy"
    )
    metrics = aliased_columns(
        n_linked="count(linked)",
        n_lost="count(truth) - count(linked)",
        mean_bias="avg(linked - truth)",
        rmse="sqrt(avg(pow(linked - truth, 2)))",
        slope="if(min(linked) < max(linked), regr_slope(truth, linked), NULL)",
    )
    return (
        union_by_name([linked, strategy_placeholders]).groupBy("strategy").agg(*metrics)
    )

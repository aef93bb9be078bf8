"""Models that predict candidate quality from features available without ground truth.

Features cover the geocoder's own confidence, agreement with the other geocoders, and the distance
to the tract boundary. The models are linear in these features. They are fitted with MLlib, saved
as a small table of weights, and applied as a plain SQL expression.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractmark.functions.basics import Sql, array, aliased_columns, quoted, struct
from tractmark.functions.geometry import EARTH_RADIUS_M, distance_m
from tractmark.geocoders import ALL_GEOCODERS
from tractmark.operators.edges import with_border_distance
from tractmark.operators.joins import with_group_aggregates
from tractmark.operators.quantiles import Quantile, summarize
from tractmark.plans.candidates import get_salt_expr
from tractmark.schemas import CANDIDATE_KEY, CONFIDENCE_SCHEMA

RADIUS_COVERAGE = 0.9

FEATURES = {
    "is_postgis": "geocoder = 'postgis'",
    "is_degauss": "geocoder = 'degauss'",
    "is_nominatim": "geocoder = 'nominatim'",
    "is_perfect_rating": "postgis_rating = 0",
    "is_poor_rating": "postgis_rating > 20",
    "is_unrated": "geocoder = 'postgis' AND postgis_rating IS NULL",
    "log_rating": "log1p(greatest(postgis_rating, 0))",
    "is_range_match": "degauss_precision = 'range'",
    "is_street_match": "degauss_precision = 'street'",
    "is_zip_match": "degauss_precision = 'zip'",
    "score_shortfall": "if(degauss_score BETWEEN 0 AND 1, 1 - degauss_score, 0)",
    "is_one_of_several": "n_results > 1",
    "is_later_result": "result_id > 1",
    "is_only_answer": "nearest_m IS NULL",
    "log_nearest_other": "log1p(nearest_m)",
    "log_farthest_other": "log1p(farthest_m)",
    "others_agreeing": "n_agreeing",
    "others_disagreeing": "n_disagreeing",
    "is_outside_tracts": "tract_geoid IS NULL",
    "log_border_distance": "log1p(border_m)",
}
LABELS = ["gc_tract_correct", "gc_diff_m"]

_INTERCEPT = "intercept"
_RIDGE_REG_PARAM = 1e-3
# Each geocoder's margin is shrunk towards the pooled margin, which is weighted as this many rows.
_POOLED_ROWS = 25


@dataclass(frozen=True)
class LinearModel:
    """A linear model stored as weights by feature name, plus an intercept."""

    weights: Mapping[str, float]

    @classmethod
    def from_table(cls, table: DataFrame) -> "LinearModel":
        return cls(_collect_as_dict(table, "term", "weight"))

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = ", ".join(
            f"({quoted(term)}, {weight!r}D)" for term, weight in self.weights.items()
        )
        return spark.sql(f"VALUES {rows} AS weights (term, weight)").coalesce(1)

    def score(self) -> Sql:
        """Return SQL for the linear predictor over the columns from :func:`with_features`."""
        terms = [f"{self.weights.get(name, 0.0)!r}D * {name}" for name in FEATURES]
        return f"({self.weights[_INTERCEPT]!r}D + {' + '.join(terms)})"


def with_features(
    candidates: DataFrame, tract_areas: DataFrame, long_replies: bool = True
) -> DataFrame:
    """Compute features for candidates with coordinates, preserving coordinate and label columns."""
    labels = [name for name in LABELS if name in candidates.columns]
    passthrough_columns = [*CANDIDATE_KEY, "tract_geoid", "lat_gc", "long_gc", *labels]
    df = candidates.filter("result_id IS NOT NULL").selectExpr(
        *passthrough_columns, *CONFIDENCE_SCHEMA.names
    )
    df = with_border_distance(df, "lat_gc", "long_gc", "tract_geoid", tract_areas)

    # Represent each geocoder by its first result that has coordinates.
    geocoder_aggs = {}
    for name in ALL_GEOCODERS:
        has_point = f"geocoder = '{name}' AND lat_gc IS NOT NULL"
        geocoder_aggs[name] = (
            f"min(if({has_point}, struct(result_id, lat_gc, long_gc, tract_geoid), NULL))"
        )
        geocoder_aggs[f"n_{name}"] = f"count_if(geocoder = '{name}')"
    df = with_group_aggregates(
        df, ["location_id"], get_salt_expr(long_replies), **geocoder_aggs
    )

    def count_other_geocoders(tract_operator: str) -> Sql:
        return " + ".join(
            f"if(geocoder != '{name}' AND tract_geoid {tract_operator} {name}.tract_geoid, 1, 0)"
            for name in ALL_GEOCODERS
        )

    def distance_to_result_m(geocoder: str) -> Sql:
        return distance_m(
            "lat_gc", "long_gc", f"{geocoder}.lat_gc", f"{geocoder}.long_gc"
        )

    agreement_columns = aliased_columns(
        gaps_m=array(
            f"if(geocoder = '{name}', NULL, {distance_to_result_m(name)})"
            for name in ALL_GEOCODERS
        ),
        nearest_m="array_min(gaps_m)",
        farthest_m="array_max(gaps_m)",
        n_agreeing=count_other_geocoders("="),
        n_disagreeing=count_other_geocoders("!="),
        n_results=" + ".join(
            f"if(geocoder = '{name}', n_{name}, 0)" for name in ALL_GEOCODERS
        ),
    )
    features = (
        f"coalesce(double({sql}), 0) AS {name}" for name, sql in FEATURES.items()
    )
    return (
        df.filter("lat_gc IS NOT NULL")
        .select("*", *agreement_columns)
        .selectExpr(*passthrough_columns, *features)
    )


def fit_tract_model(training: DataFrame) -> LinearModel:
    """Fit a logistic regression that predicts whether a candidate's tract is correct."""
    examples = _build_training_examples(training, "gc_tract_correct")
    n_positive, n_negative = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not (n_positive and n_negative):
        return LinearModel({_INTERCEPT: math.log((n_positive + 1) / (n_negative + 1))})
    return _to_linear_model(
        LogisticRegression(regParam=_RIDGE_REG_PARAM, maxIter=30, tol=1e-4).fit(
            examples
        )
    )


def p_correct(model: LinearModel) -> Sql:
    """Return SQL for the probability of a correct tract, given a model from :func:`fit_tract_model`."""
    return f"1 / (1 + exp(-{model.score()}))"


def fit_radius_model(
    training: DataFrame, coverage: float = RADIUS_COVERAGE
) -> LinearModel:
    """Fit a linear regression on log error, with per-geocoder margins calibrated to ``coverage``."""
    examples = _build_training_examples(training, "log1p(gc_diff_m)")
    min_label, max_label = examples.selectExpr("min(label)", "max(label)").first()
    if min_label == max_label:
        return LinearModel({_INTERCEPT: max_label or 0.0})
    base_model = _to_linear_model(
        LinearRegression(regParam=_RIDGE_REG_PARAM, solver="normal").fit(examples)
    )
    residuals = training.selectExpr(
        "explode(array(geocoder, 'all')) AS scope",
        f"log1p(gc_diff_m) - {base_model.score()} AS residual",
    )
    metrics = {"n": "count(residual)", "margin": Quantile(coverage)}
    residual_stats = summarize(residuals, ["scope"], "residual", metrics)
    margins = _collect_as_dict(
        residual_stats.selectExpr("scope", "struct(n, margin) AS margin"),
        "scope",
        "margin",
    )
    weights = dict(base_model.weights)
    pooled_margin = margins["all"].margin
    for name in ALL_GEOCODERS:
        n_rows, geocoder_margin = margins.get(name, (0, None))
        weights[f"is_{name}"] += (
            n_rows * (geocoder_margin or 0) + _POOLED_ROWS * pooled_margin
        ) / (n_rows + _POOLED_ROWS)
    return LinearModel(weights)


def radius_m(model: LinearModel) -> Sql:
    """Return SQL for a :func:`fit_radius_model` error radius, capped at half the Earth's circumference."""
    return f"least(expm1(greatest({model.score()}, 0)), pi() * {EARTH_RADIUS_M})"


def select_most_likely_candidate(features: DataFrame, model: LinearModel) -> DataFrame:
    """Select the candidate most likely to be in the correct tract among each location's ``n_options``."""
    output_columns = [
        "geocoder",
        "result_id",
        "tract_geoid",
        *(c for c in LABELS if c in features.columns),
    ]
    scored_candidate = struct(
        doubt=f"-{model.score()}", **{name: name for name in output_columns}
    )
    return (
        features.filter("tract_geoid IS NOT NULL")
        .groupBy("location_id")
        .agg(*aliased_columns(n_options="count(*)", pick=f"min({scored_candidate})"))
        .selectExpr(
            "location_id", "n_options", *(f"pick.{name}" for name in output_columns)
        )
    )


def _build_training_examples(training: DataFrame, label: Sql) -> DataFrame:
    vector = array_to_vector(F.expr(array(FEATURES)))
    features_column = vector.alias(
        "features", metadata={"ml_attr": {"num_attrs": len(FEATURES)}}
    )
    return training.select(
        features_column, *aliased_columns(label=f"double({label})")
    ).filter("label IS NOT NULL")


def _to_linear_model(fitted) -> LinearModel:
    weights = dict(zip(FEATURES, fitted.coefficients.toArray().tolist()))
    return LinearModel({_INTERCEPT: fitted.intercept, **weights})


def _collect_as_dict(table: DataFrame, key: str, value: str) -> dict:
    """Collect two columns to the driver as a dict. Only for tables with a row per feature or geocoder."""
    return dict(table.select(key, value).collect())

"""Test approximate, sampling and model jobs against exact values and held-out locations."""

from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from tests.builders import frame, collect_sorted_rows, write_inputs
from tests.small_study import small_study_tables
from tractmark.jobs import exploration, geocoding, learning
from tractmark.plans import models
from tractmark.plans.band_order import HOLDOUT_CONDITION
from tractmark.plans.comparison import build_comparison
from tractmark.plans.locations import estimate_distinct_addresses, sample
from tractmark.plans.study import Study
from tractmark.schemas import CANDIDATE_KEY
from tractmark.sources.scratch import stage

KEY_COLUMNS = ["location_id", "geocoder", "result_id"]


def test_approx_distinct_addresses_within_five_percent(spark, data_dir, expected):
    exact_counts = expected.query(
        """SELECT if(grouping(state_abbr), 'all', 'state') AS scope, state_abbr, count(*) AS n,
            count(DISTINCT nullif(upper(replace(location_source_value, ' ', '')), '')) AS exact
        FROM locations GROUP BY ROLLUP (state_abbr)"""
    ).to_pandas()
    merged = (
        geocoding.approx_distinct_addresses(spark, data_dir)
        .toPandas()
        .merge(exact_counts, how="outer")
    )
    assert (merged["n_locations"] == merged["n"]).all()
    assert (
        (merged["n_addresses"] - merged["exact"]).abs() <= 0.05 * merged["exact"]
    ).all()


@pytest.mark.parametrize("rows", [[], [(1, "  "), (2, None)]])
def test_distinct_address_estimate_is_zero_for_empty_or_blank_input(spark, rows):
    estimates_df = estimate_distinct_addresses(frame(spark, rows, "locations"))
    assert collect_sorted_rows(estimates_df.where("scope = 'all'")) == [
        ("all", None, len(rows), 0)
    ]


def test_sample_is_uniform_and_depends_only_on_seed(spark, data_dir, expected):
    sampled_rows = (
        geocoding.sample_trial_locations(spark, data_dir).toArrow().to_pylist()
    )
    all_rows = expected.query("FROM locations ORDER BY location_id").to_pylist()
    relative_positions = {all_rows.index(row) / len(all_rows) for row in sampled_rows}
    assert (
        len(relative_positions) == 100 and 0.4 < np.mean(list(relative_positions)) < 0.6
    )

    ids_df = spark.range(1000).toDF("location_id")
    assert collect_sorted_rows(sample(ids_df, 9, 1)) == collect_sorted_rows(
        sample(ids_df.repartition(5), 9, 1)
    )
    assert collect_sorted_rows(sample(ids_df, 9, 1)) != collect_sorted_rows(
        sample(ids_df, 9, 2)
    )


def test_radius_model_has_90_percent_coverage_and_beats_constant_baseline(
    spark, data_dir
):
    predictions = learning.error_radius_model(spark, data_dir).toPandas()
    train = predictions[~predictions["held_out"]]
    test = predictions[predictions["held_out"]]

    def pinball_loss(radius):
        residual = np.log1p(test["gc_diff_m"]) - np.log1p(radius)
        return np.maximum(0.9 * residual, -0.1 * residual).mean()

    assert 0.87 <= (test["gc_diff_m"] <= test["radius_m"]).mean() <= 0.93
    assert pinball_loss(test["radius_m"]) < 0.8 * pinball_loss(
        train["gc_diff_m"].quantile(0.9)
    )


def test_every_candidate_is_scored(spark, small_dir):
    scores = {
        row[:3]: row[-2:]
        for row in collect_sorted_rows(learning.score_candidates(spark, small_dir))
    }
    assert list(scores) == collect_sorted_rows(
        geocoding.normalize_candidates(spark, small_dir), *CANDIDATE_KEY
    )
    assert (
        scores.pop((8, "nominatim", 1))
        == scores.pop((8, "nominatim", 2))
        == (None, None)
    )
    assert scores.pop((12, "postgis", 1))[0] == 0
    assert all(
        0 < p_correct < 1 and radius_m >= 0 for p_correct, radius_m in scores.values()
    )


def test_training_ignores_holdout_and_inference_ignores_ground_truth(
    spark, small_dir, output_dir, tmp_path
):
    def collect_scores(scores_df) -> np.ndarray:
        return np.array([row[-2:] for row in collect_sorted_rows(scores_df)], float)

    baseline_scores = collect_scores(
        learning.score_candidates(spark, small_dir, output_dir)
    )

    def write_inputs_without_coordinates(name: str, location_ids) -> str:
        tables = small_study_tables()
        masked_rows = [
            row[:-2] if row[0] in location_ids else row for row in tables["locations"]
        ]
        return write_inputs(tmp_path / name, tables | {"locations": masked_rows})

    retrained_df = learning.score_candidates(
        spark, write_inputs_without_coordinates("held out", (5, 10))
    )
    saved_model_df = learning.score_candidates(
        spark, write_inputs_without_coordinates("all", range(13)), output_dir
    )
    for rescored_df in (retrained_df, saved_model_df):
        assert np.allclose(
            collect_scores(rescored_df), baseline_scores, rtol=1e-4, equal_nan=True
        )


@pytest.mark.parametrize("long_replies", [False, True])
def test_scoring_computes_border_distance_once_and_matches_models_fit_on_comparison(
    spark, small_dir, store, output_dir, monkeypatch, long_replies
):
    study = Study(spark, small_dir)
    comparison_df = build_comparison(
        study.trusted_truth(tracts=True), study.candidates, study.layers.tracts
    )
    training_df = stage(
        models.with_features(comparison_df, study.layers.areas("tract_2020")).where(
            f"NOT {HOLDOUT_CONDITION}"
        )
    )
    expected_models = {
        "tract": models.fit_tract_model(training_df),
        "radius": models.fit_radius_model(training_df),
    }

    border_distance_spy = Mock(wraps=models.with_border_distance)
    monkeypatch.setattr(models, "with_border_distance", border_distance_spy)
    monkeypatch.setattr(Study, "long_replies", long_replies)
    learning.score_candidates(spark, small_dir, output_dir)
    assert border_distance_spy.call_count == 1
    for name, model in expected_models.items():
        saved_model = models.LinearModel.from_table(store.read(f"scoring_{name}_model"))
        assert saved_model.weights == pytest.approx(model.weights, rel=1e-4, abs=1e-6)
